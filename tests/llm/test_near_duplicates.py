import random
import re

import numpy as np

from enrichkit.llm.near_duplicates import group_near_duplicates, may_be_alike, most_differing, signature, sketch
from enrichkit.operators.components import connected_components
from tests.llm.corpus import documents, mixed_texts, table_texts


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, similarity):
    """Groups from a comparison of all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            shared = len(sets[a] & sets[b]) if sets[a] and sets[b] else 0
            if shared and 100 * shared >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_equals_brute_force(spark):
    rows = mixed_texts() + [(20_000 + i, t) for i, t in table_texts("sf0.01")[:500]]
    for similarity in (80, 85):
        assert groups(group_near_duplicates(documents(spark, rows).repartition(4), similarity=similarity)) == brute_force(rows, similarity)


def test_large_group_of_edited_copies(spark):
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(draw.choice((0, 1, 2, 3, 4, 6, 9))):
            words[draw.randrange(len(words))] = f"edit{i}x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    assert groups(group_near_duplicates(documents(spark, rows), similarity=85)) == brute_force(rows, 85)


def test_alike_sets_are_not_ruled_out_by_their_signatures():
    draw = np.random.default_rng(4)
    for _ in range(6000):
        values = draw.integers(0, 1 << 63, 90, dtype=np.uint64)  # 80 of 100 are shared
        assert (signature(values[:90]) != signature(np.append(values[:80], draw.integers(0, 1 << 63, 10, dtype=np.uint64)))).sum() <= most_differing(80)


def test_sketches_rule_out_only_sets_that_are_not_alike(spark):
    """Pairs of random sets with a share of their union in common, for sets of several sizes."""
    draw = np.random.default_rng(8)
    for shared, passes in ((0.8, lambda share: share == 1), (0.65, lambda share: share < 0.5)):
        rows = []
        for size in (20, 100, 300, 1000, 5000):
            for _ in range(300):
                union = draw.integers(0, 1 << 64, size, dtype=np.uint64)
                common, own = union[: int(np.ceil(shared * size))], union[int(np.ceil(shared * size)) :]
                pair = [np.sort(np.concatenate([common, part])) for part in (own[::2], own[1::2])]
                rows.append([len(pair[0]), len(pair[1]), *(sketch(values).tolist() for values in pair)])
        pairs = spark.createDataFrame(rows, "n int, n_a int, sketch array<short>, sketch_a array<short>")
        assert passes(pairs.where(may_be_alike(80)).count() / len(rows))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(500, 501), (7, 7)], "a long, b long")
    roots = {r.id: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(101)}, 500: 500, 501: 500}


def test_one_row_of_each_group_is_kept(spark):
    same, other = "five or more words make up this text", "quite another text of several words"
    rows = [(2, same), (2, same), (7, same), (None, other), (None, other), (2, "the same id with a text of its own")]
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in group_near_duplicates(documents(spark, rows).repartition(3)).collect()), key=str)
    assert got == sorted([(2, 2, True), (2, 2, False), (7, 2, False), (None, None, True), (None, None, False), (2, 2, True)], key=str)


def test_rows_without_id_and_empty_table(spark):
    text = "five or more words make up this text"
    rows = [(None, text), (3, text.upper()), (None, "quite another text of several words"), (5, None), (6, "")]
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in group_near_duplicates(documents(spark, rows)).collect()), key=str)
    assert got == sorted([(None, 3, False), (3, 3, True), (None, None, True), (5, 5, True), (6, 6, True)], key=str)
    assert group_near_duplicates(documents(spark, [])).count() == 0
