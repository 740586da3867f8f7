"""Operators made of built-in expressions, compared with plain Python on the same texts."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from enrichkit.llm import fingerprints, licenses, quality, sharding
from enrichkit.llm.license_texts import LICENSE_TEXTS
from tests.llm.corpus import documents, mixed_texts, odd_texts

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    covered = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark):
    rows = mixed_texts()
    got = {r[0]: tuple(r[1:]) for r in quality.measure(documents(spark, rows)).collect()}
    assert got == {i: measured(t) for i, t in rows}


def test_exact_binomial_tail(spark):
    cases = [(10, 0), (50, 3), (2000, 5), (100_000, 150)]
    df = spark.createDataFrame(cases, "n long, k long")
    for n, k, tail in df.select("n", "k", quality._tail("n", "k", 0.004)).collect():
        terms = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.004) + (n - i) * math.log1p(-0.004)
                 for i in range(k + 1)]
        assert tail == pytest.approx(max(terms) + math.log(sum(math.exp(t - max(terms)) for t in terms)), rel=1e-9)


def test_cutoffs_spare_good_documents(spark):
    """Made-up measures: good documents hold few symbols, bad ones many; one language has too few labels."""
    rule = (quality.Rule("symbols", "n_symbols / n_words", (0.05, 0.1, 0.3)),)
    rows = spark.range(6000).selectExpr(
        "id as doc_id", "if(id % 100 = 0, 'fr', 'en') as lang", "100L as n_words", "0L as n_repeat_words",
        "if(id % 10 = 0, 50L, if(id % 10 = 1, 8L, 2L)) as n_symbols",
    )
    labels = rows.selectExpr("doc_id", "int(n_symbols < 50) as quality").union(spark.createDataFrame([(99_999, 1), (3, None)], "doc_id long, quality int"))
    judged = quality.judge(rows, labels, stratum="lang", rules=rule).groupBy("lang", "n_symbols").agg(
        F.min("kept").alias("all"), F.max("kept").alias("any")).collect()
    # A tenth of the good ones would fall at 0.05, so 0.1 is the strictest safe cutoff; French proves nothing.
    assert {(r.lang, r.n_symbols): (r["all"], r["any"]) for r in judged} == {
        ("en", 2): (True, True), ("en", 8): (True, True), ("en", 50): (False, False), ("fr", 50): (True, True)}


def test_quality_without_labels_or_documents(spark):
    docs = documents(spark, [(1, " ".join(map(str, range(20)))), (2, "few words"), (3, "again and again it says so " * 5), (None, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = quality.judge(quality.measure(docs, keep=("lang",)), labels, stratum="lang").collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in judged} == {1: (False, True), 2: (True, False), 3: (True, False), None: (True, False)}
    assert quality.judge(quality.measure(documents(spark, []), keep=("lang",)), labels, stratum="lang").count() == 0


def test_licenses_in_any_dress(spark):
    mit = LICENSE_TEXTS["MIT"][0]
    rows = [
        (1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("\n\n", "\n \n")),
        (2, "Some text.\n  * LICENSED under the apache licence -- version 2.0\nMore. \nReleased under the MIT License\nReleased under the MIT License."),
        (3, mit[: len(mit) // 2]), (4, None), (5, ""), (6, "license"),
        (7, mit.replace("sublicense", "sub-license").replace("License", "Licence").replace(" ", "\n", 5)),
    ]
    got = licenses.scan_licenses(documents(spark, rows), licenses.known_licenses(spark)).collect()
    found = {r.doc_id: (r.license, r.notices, r.n_notices) for r in got}
    nothing = (None, [], 0)
    assert found == {1: ("MIT", [], 0), 2: (None, ["Apache-2.0", "MIT"], 3), 3: nothing, 4: nothing, 5: nothing, 6: nothing, 7: ("MIT", [], 0)}
    assert licenses.scan_licenses(documents(spark, []), licenses.known_licenses(spark)).count() == 0
    every = [(i, t) for i, t in enumerate(t for texts in LICENSE_TEXTS.values() for t in texts)]
    names = [name for name, texts in LICENSE_TEXTS.items() for _ in texts]
    got = licenses.scan_licenses(documents(spark, every), licenses.known_licenses(spark)).collect()
    assert {r.doc_id: r.license for r in got} == dict(enumerate(names))


def test_line_breaks_do_not_hide_a_license(spark):
    mit, bsd = LICENSE_TEXTS["MIT"][0], LICENSE_TEXTS["BSD-3-Clause"][0]
    names = "Copyright (c) 2020 A. Person\n© 2021-2023 Some Company, Inc. All rights reserved.\n\n"
    owner = bsd.replace("COPYRIGHT HOLDER", "COPYRIGHT\nOWNER").replace("copyright holder", "\ncopyright owner")
    texts = [names + mit, " ".join((names + mit).split()), names + owner, "\n".join((names + owner).split()), " ".join((names + owner).split())]
    rows = list(enumerate(texts)) + [(9, names + "Some more terms apply. " + mit), (10, names)]
    rows += [(20 + i, " ".join(max(LICENSE_TEXTS[name], key=len).split())) for i, name in enumerate(("Apache-2.0", "GPL-2.0", "GPL-3.0"))]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(documents(spark, rows), licenses.known_licenses(spark)).collect()}
    assert found == {0: "MIT", 1: "MIT", 2: "BSD-3-Clause", 3: "BSD-3-Clause", 4: "BSD-3-Clause", 9: None, 10: None,
                     20: "Apache-2.0", 21: "GPL-2.0", 22: "GPL-3.0"}


def test_full_texts_of_long_licenses(spark):
    rows = []
    for i, name in enumerate(names := ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]):
        text = max(LICENSE_TEXTS[name], key=len)
        assert len(text) > 7000
        rows += [(i, text), (i + 10, text.partition("END OF TERMS AND CONDITIONS")[0])]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(documents(spark, rows), licenses.known_licenses(spark)).collect()}
    assert found == {i + at: name for i, name in enumerate(names) for at in (0, 10)}


def test_edited_copies_and_successors(spark):
    rows = mixed_texts()
    result = {r.doc_id: r for r in fingerprints.compare_with_edited(documents(spark, rows).repartition(4)).collect()}
    ordered = sorted(rows)
    assert len(result) == len(rows)
    for (doc_id, text), (next_id, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following, r = text or "", following or "", result[doc_id]
        cut = len(text) // 4
        assert r.edited_text == text[: len(text) - cut] + following[:cut]
        a, b, c = map(set, (r.anchors, r.edited_anchors, result[next_id].anchors))
        assert r.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r.near_next == pytest.approx(len(a & c) / len(a | c) if a | c else 1)
    long = [r for r in result.values() if len(r.text) > 1000 and r.doc_id < 10_000]
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_anchors_depend_on_their_window_alone(spark):
    words = [f"w{i * i % 997}" for i in range(400)]
    texts = [" ".join(words), " ".join(["new", "start"] + words[:200] + ["changed"] + words[201:]), "one two", "ONE  two", None]
    df = fingerprints.with_anchors(documents(spark, list(enumerate(texts))), "text", "anchors").orderBy("doc_id")
    whole, edited, few, same, none = (r.anchors for r in df.collect())
    assert 0.35 * 400 < len(whole) < 0.65 * 400
    assert sum((Counter(whole) - Counter(edited)).values()) <= 5
    assert few == same and len(few) == 1 and not none


def test_every_text_with_words_has_an_anchor(spark):
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(n))) for n in range(1, 9) for i in range(100 * n, 100 * n + 60)]
    found = fingerprints.with_anchors(documents(spark, rows), "text", "anchors").select("anchors").collect()
    assert all(r.anchors for r in found) and len({tuple(r.anchors) for r in found}) == len(rows)


def test_successors_of_odd_ids(spark):
    text = "some words that stand in each of these made-up documents"
    rows = [(5, text), (None, text), (5, text), (-3, text + " x")]
    got = fingerprints.compare_with_edited(documents(spark, rows)).collect()
    assert sorted((r.doc_id is None, r.near_next is None) for r in got) == [(False, False)] * 3 + [(True, True)]
    assert fingerprints.compare_with_edited(documents(spark, [])).count() == 0


def test_shards_are_even_and_gapless(spark):
    tree = sharding.layout(24)
    rows = [(i, f"text {i % 7}") for i in range(24_000)] + [(None, t) for t in odd_texts()]
    placed = sharding.assign_shards(documents(spark, rows).repartition(6), tree, grown=sharding.with_own_region(tree), block_rows=20).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert len(placed) == len(rows) and sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(850 < len(s) < 1150 for s in slots.values())
    assert 800 < sum(r.grown_shard == 24 for r in placed) < 1120
    assert sharding.assign_shards(documents(spark, []), tree).count() == 0


def test_weights_move_documents_within_changed_subtrees_only(spark):
    tree = sharding.layout(8, racks=2, shards_per_rack=2)
    heavier = [s if s.number != 0 else sharding.Shard(s.region, s.rack, 0, 3.0) for s in tree]
    both = spark.range(20_000).select(
        sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new")).collect()
    assert all(r.old == r.new or r.new < 4 for r in both)  # region 0 grew; nothing moves to or within region 1
    assert 0.27 < sum(r.new == 0 for r in both) / len(both) < 0.33
