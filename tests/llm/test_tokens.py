import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from enrichkit.llm import bpe, token_counts
from enrichkit.llm.tokens import TextTokenizer
from tests.llm.corpus import documents, mixed_texts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")


def reference(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def random_texts(n=1500):
    draw = random.Random(9)
    alphabet = ["a", "B", "é", "́", ".", ",", "'s", " ", " ", "\n", "\t", "1", "<|endoftext|>", "<|", "日", "the", "\x1c", "\xa0"]
    return ["".join(draw.choice(alphabet) for _ in range(draw.randrange(30))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_pieces_give_the_library_ids(name):
    path = os.path.join(FOLDER, name)
    own, library = TextTokenizer(path), reference(path)
    for text in random_texts() + [t or "" for _, t in mixed_texts()]:
        assert np.frombuffer(own.ids(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_merges_give_the_library_ids_and_texts():
    codec, library = bpe.codec(BYTES), reference(BYTES)
    for text in random_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode([text])[0], np.int32).tolist() == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
    assert codec.decode([bpe.codec(BYTES).byte_ids[0xE6]]) == "�"  # half a character


def test_words_merged_together_equal_single_merges():
    codec = bpe.BytePairCodec(BYTES)
    texts = random_texts() + [t or "" for _, t in mixed_texts()] + ["ab" * n + " " + "the" * n for n in range(1, 40)]
    codec.encode(texts)
    assert len(codec._words) > 5000
    assert all(tuple(np.frombuffer(ids, np.int32)) == codec.merge(word) for word, ids in codec._words.items() if word not in codec.special)


def test_ids_beyond_the_codec_are_refused():
    with pytest.raises(ValueError, match="24 bits"):
        bpe.PairRules({(1, 2): (0, 1 << 24)})


def test_pair_ranks_root_is_the_leftmost_lowest():
    draw = random.Random(4)
    for _ in range(200):
        ranks = [draw.choice((None, draw.randrange(6))) for _ in range(draw.randrange(1, 20))]
        tree = bpe.PairRanks(ranks)
        for _ in range(20):
            at = draw.randrange(len(ranks))
            ranks[at] = draw.choice((None, draw.randrange(6)))
            tree.set(at, ranks[at])
            left = [r for r in ranks if r is not None]
            assert tree.lowest() == (ranks.index(min(left)) if left else None)


def test_round_trip_of_documents(spark):
    rows = mixed_texts()
    docs = documents(spark, rows).repartition(3)
    decoded = {r.doc_id: r for r in bpe.round_trip(docs, BYTES).collect()}
    assert decoded == {r.doc_id: r for r in bpe.decode(bpe.encode(docs, BYTES), BYTES).collect()}
    library = reference(BYTES)
    for doc_id, text in rows:
        assert decoded[doc_id].text == (text or "") and decoded[doc_id].ids == library.encode(text or "", add_special_tokens=False).ids
    assert bpe.encode(documents(spark, []), BYTES).count() == 0


def test_counts_come_from_the_cache_once_stored(spark, scratch_dir):
    rows, library, cache = mixed_texts(), reference(BYTES), f"{scratch_dir}/cache"
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows}
    for _ in range(2):
        counts = token_counts.count_tokens(documents(spark, rows), BYTES, cache)
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts.collect()} == want
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for _, t in rows})  # one entry a distinct text, none added by the second run
    more = documents(spark, [(1, "a new text"), (None, None), (1, "a new text")])
    assert sorted(r.n_tokens for r in token_counts.count_tokens(more, BYTES, cache).collect()) == [0, 3, 3]
    assert spark.read.parquet(cache).count() == stored.count() + 1
    # Another tokenizer shares the table but not the counts.
    other = os.path.join(FOLDER, "word_bpe_49k.json")
    assert token_counts.count_tokens(more.limit(1), other, cache).collect()[0].n_tokens == 3
    assert token_counts.count_tokens(documents(spark, []), BYTES, cache).count() == 0
