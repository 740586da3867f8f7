"""The document queries' columns against plain Python versions, over a small folder of tables."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from enrichkit.llm import queries
from tests.conftest import table_dir

from .corpus import documents, mixed_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(mixed_texts())


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("tables")
    documents(spark, list(texts.items())).write.parquet(str(path / "documents.parquet"))
    shutil.copy(os.path.join(table_dir("sf0.001"), "labels.parquet"), path / "labels.parquet")
    return str(path)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def by_id(df, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: tuple(row)[1:] for row in rows}


def library_ids(texts: dict[int, str | None], name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}


def test_secret_scan(spark, folder, texts):
    kinds = {
        "assign": (r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I, 6),
        "access": (r"(AKIA[A-Z0-9]+)", 0, 20),
        "hex": (r"([0-9a-f]+)", 0, 24),
    }

    def expected(text: str) -> tuple:
        spans = [
            (match.start(), order, match.end(), kind)
            for order, (kind, (pattern, flags, least)) in enumerate(kinds.items())
            for match in re.finditer(pattern, text, flags) if len(match[1]) >= least
        ]
        count = Counter(kind for *_, kind in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        return *(count[kind] for kind in kinds), sha(listed)

    got = by_id(queries.secret_scan(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256")
    assert got == {i: expected(text or "") for i, text in texts.items()}


def test_shard_documents(spark, folder, texts):
    rows = queries.shard_documents(spark, folder).collect()
    data = {i: (text or "").encode() for i, text in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(d) + 8, zlib.crc32(d)) for i, d in data.items()}
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_edited_documents(spark, folder, texts):
    ids = sorted(texts)
    edited = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[i] or "", texts[after] or ""
        quarter = len(text) // 4
        edited[i] = len(text), sha(text[: len(text) - quarter] + other[:quarter])
    found = queries.document_fingerprints(spark, folder)
    assert by_id(found, "n_chars", "edited_sha256") == edited
    same = defaultdict(set)
    for i, (fingerprint,) in by_id(found, "fingerprint").items():
        same[texts[i] or ""].add(fingerprint)
    assert all(len(fingerprints) == 1 for fingerprints in same.values())


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - 99):
            passage = data[start : start + 100]
            if passage in seen:
                covered[start : start + 100] = b"\x01" * 100
            seen.add(passage)
        kept = bytes(byte for byte, gone in zip(data, covered) if not gone)
        expected[i] = len(data), sum(covered), len(re.findall(b"\x01+", covered)), sha(kept)
    assert by_id(queries.repeated_passages(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_tokens(spark, folder, texts):
    ids = library_ids(texts, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = {i: tokenizer.decode(found, skip_special_tokens=False) for i, found in ids.items()}
    assert by_id(queries.bpe_round_trip(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (len(found), sha(",".join(map(str, found))), sha(decoded[i])) for i, found in ids.items()
    }
    assert by_id(queries.token_count_report(spark, folder), "n_bytes", "n_tokens", "over_limit") == {
        i: (len((texts[i] or "").encode()), len(found), len(found) > 512) for i, found in ids.items()
    }


def test_packed_sequences(spark, folder, texts):
    ids = {i: [*found, 1] for i, found in library_ids(texts, "word_bpe_49k.json").items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_sequences(spark, folder).collect():
        assert row.doc_tokens == len(ids[row.doc_id])
        part = ids[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(b"".join(n.to_bytes(4, "little") for n in part))
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))

    def total(parts: list[tuple[int, int]]) -> int:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        return end

    assert {i: total(parts) for i, parts in pieces.items()} == {i: len(found) for i, found in ids.items()}
    assert max(map(total, sequences.values())) <= 2048


def test_quality_measures(spark, folder, texts):
    def expected(text: str) -> tuple:
        words = WORD.findall(text)
        windows = defaultdict(list)
        for start in range(len(words) - 4):
            windows[tuple(words[start : start + 5])].append(start)
        repeated = {s + k for starts in windows.values() if len(starts) > 1 for s in starts for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
        )

    judged = queries.quality_rules(spark, folder)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert by_id(judged, *columns) == {i: expected(text or "") for i, text in texts.items()}
    assert judged.where("base_failed and kept or kept is null").isEmpty()


def test_near_duplicate_groups(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert by_id(queries.near_duplicate_groups(spark, folder), "n_shingles", "component_id", "kept") == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts
    }
