import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from enrichkit.llm.packing import RoomTree, best_fit_decreasing, fill_gaps, pack, padding, Piece
from tests.llm.corpus import documents, mixed_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_every_token_lies_in_one_place(spark):
    rows = mixed_texts()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(documents(spark, rows).repartition(3), FILE, end_id=1).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(ids) > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for (doc_id, _), want in zip(rows, reference_ids([t for _, t in rows])):
        got = [i for start, ids, _ in sorted(pieces[doc_id]) for i in ids]
        assert got == want and {n for *_, n in pieces[doc_id]} == {len(want)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    lengths = np.array([sum(n for _, n in s) for s in sequences.values()])
    assert padding(lengths) <= 3 * 2048 + 0.01 * lengths.sum()  # one open sequence a task, and crumbs


def test_tree_finds_the_tightest_room():
    draw, tree, rooms = random.Random(1), RoomTree(50), []
    for step in range(3000):
        if draw.random() < 0.5:
            rooms.append(draw.randrange(51))
            tree.add(rooms[-1], step)
        length = draw.randrange(1, 51)
        fitting = [r for r in rooms if r >= length]
        found = tree.take_tightest(length)
        assert (found and found[0]) == (min(fitting) if fitting else None)
        if found:
            rooms.remove(found[0])


def test_gaps_are_filled_by_cutting():
    draw = random.Random(2)
    pieces = [Piece(i, 0, 0, bytes(4 * draw.randrange(1, 100))) for i in range(400)]
    sequences = fill_gaps(best_fit_decreasing(pieces, 100), 100, 3)
    lengths = sorted(sum(map(len, s)) for s in sequences)
    assert sum(lengths) == sum(map(len, pieces)) and lengths[-1] <= 100 and lengths[1] > 97


def test_rows_without_text_or_id(spark):
    rows = pack(documents(spark, [(None, None), (None, ""), (1, "a")]), FILE, end_id=7).collect()
    assert sorted(r.length for r in rows) == [1, 1, 2] and len({r.sequence_id for r in rows}) <= 3
    assert pack(documents(spark, []), FILE, end_id=7).count() == 0


@pytest.mark.parametrize("lengths, tokens", [([2048, 1024, 1], 0), ([2047, 3], 1 + 2045)])
def test_padding(lengths, tokens):
    assert padding(lengths) == tokens
