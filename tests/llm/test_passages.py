import random

from enrichkit.llm.passages import remove_repeats
from tests.llm.corpus import documents, mixed_texts


def brute_force(rows, length=100):
    """Bytes left of each text when every string is looked up among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                removed[i : i + length] = b"\1" * length
            seen.add(string)
        out[doc_id] = bytes(b for b, gone in zip(data, removed) if not gone)
    return out


def left(df):
    return {r.doc_id: bytes(r.kept) for r in df.collect()}


def test_equals_brute_force(spark):
    rows = mixed_texts()
    result = remove_repeats(documents(spark, rows).repartition(5)).collect()
    want = brute_force(rows)
    assert {r.doc_id: bytes(r.kept) for r in result} == want
    for r in result:
        assert r.n_bytes - sum(s.end - s.start for s in r.spans) == len(r.kept)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_overlaps_and_short_alphabets(spark):
    draw = random.Random(5)
    base = ["".join(draw.choice("ab") for _ in range(400)) for _ in range(6)]
    rows = []
    for i in range(60):
        a, b = draw.choice(base), draw.choice(base)
        at = draw.randrange(300)
        rows.append((i, a[at : at + draw.randrange(90, 180)] + b[: draw.randrange(300)] + "xy" * draw.randrange(80)))
    assert left(remove_repeats(documents(spark, rows).repartition(7))) == brute_force(rows)


def test_frequent_line_is_dealt_to_several_tasks(spark):
    draw = random.Random(6)
    line = "All that follows is repeated in each of the documents of this made-up corpus, again and again."
    rows = [(i, f"{draw.random()} {line} {draw.random()} {line * 2}") for i in range(300)]
    assert left(remove_repeats(documents(spark, rows).repartition(4), task_stretches=5)) == brute_force(rows)


def test_whole_characters_stay_valid(spark):
    # The three-byte characters differ in their last byte only, so a repeat ends inside one.
    same = " ".join(str(i * i) for i in range(100, 125))
    rows = [(1, same + "日"), (2, same + "旤"), (3, None)]
    kept = left(remove_repeats(documents(spark, rows), whole_characters=True))
    assert kept[2].decode() == "旤" and kept[1].decode() == rows[0][1] and kept[3] == b""


def test_first_of_repeated_rows_keeps_its_text(spark):
    text = " ".join(str(i * i) for i in range(60))
    rows = [(1, text), (1, text), (2, text + " and more"), (3, "short"), (3, "short"), (1, "0" + text)]
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(documents(spark, rows).repartition(3)).collect())
    assert [doc_id for doc_id, _ in kept] == [1, 1, 1, 2, 3, 3] and kept[3:] == [(2, " and more"), (3, "short"), (3, "short")]
    # Whichever of the three rows comes first is whole, and at most the added digit is left of the others.
    assert sorted(len(t) for _, t in kept[:3]) in ([0, 0, len(text) + 1], [0, 1, len(text)])


def test_rows_without_id_and_empty_table(spark):
    text = "q" * 20 + " something long enough to be ranked, which both of these made-up rows contain in full, to the end"
    kept = remove_repeats(documents(spark, [(None, text), (4, text)]))
    assert sorted(len(r.kept) for r in kept.collect()) == [len(text)] * 2
    assert remove_repeats(documents(spark, [])).count() == 0
