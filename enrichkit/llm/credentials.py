"""Find credentials in documents: known forms, and strings that look random.

Three patterns cover credentials of a known form.  A character model finds the
rest: Markov models of random strings and of ordinary ones, trained from labelled
samples, give a long string its likelihoods, and their ratio decides.  Ordinary are
the words of the samples, and the names, paths and dividers of ``identifiers.txt``;
each has a model of its own, so that much prose does not make names in code unlikely.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.common import lean

#: Kinds of finding, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?((?-i:[A-Za-z0-9+/_.=-]+))", re.I | re.A)
_ASSIGN_HINTS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

# Characters that the models tell apart; every other one ends an identifier.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_STATES = len(ALPHABET) + 1
_STATE_OF_BYTE = np.zeros(256, np.int64)
_STATE_OF_BYTE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, _STATES)

# Characters whose pairs are counted at once.
_PIECE = 1 << 17

#: Least log-likelihood ratio, in nats, at which a string counts as random.
LEAST_LOG_RATIO = 15.0
# Share of the uniform distribution in the random model, for alphabets the samples lack.
_UNIFORM_SHARE = 0.5


def known_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the credentials of a known form, by place and kind."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))


def pair_counts(text: str) -> np.ndarray:
    """How often each pair of neighbouring characters occurs inside the text's identifiers."""
    data = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    total = np.zeros(_STATES * _STATES, np.int64)
    # Pieces overlap by the character that is in a pair with the next piece's first.
    for at in range(0, len(data) - 1, _PIECE):
        states = _STATE_OF_BYTE[data[at : at + _PIECE + 1]]
        total += np.bincount(states[:-1] * _STATES + states[1:], minlength=_STATES * _STATES)
    return total


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of random against each kind of ordinary for each pair of characters."""

    log_ratio: np.ndarray

    @classmethod
    def of_counts(cls, random: np.ndarray, *ordinary: np.ndarray) -> SecretModel:
        """From pair counts of random strings and of each kind of ordinary ones."""

        def transitions(counts: np.ndarray) -> np.ndarray:
            inside = counts.reshape(_STATES, _STATES)[1:, 1:] + 1.0 / (_STATES - 1)
            return inside / inside.sum(axis=1, keepdims=True)

        uniform = 1.0 / (_STATES - 1)
        of_random = _UNIFORM_SHARE * uniform + (1 - _UNIFORM_SHARE) * transitions(random)
        return cls(np.stack([np.log(of_random) - np.log(transitions(counts)) for counts in ordinary]))

    def score(self, value: str) -> float:
        """Log-likelihood ratio of a string over :data:`ALPHABET`, against the kind that explains it best."""
        states = _STATE_OF_BYTE[np.frombuffer(value.encode(), np.uint8)] - 1
        return float(self.log_ratio[:, states[:-1], states[1:]].sum(axis=1).min())


def labelled_samples(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Training samples from the documents themselves: ``sample`` and ``random``.

    The values of credentials of a known form are samples of random strings; what
    remains of the texts holds the ordinary identifiers.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            random, ordinary = [], []
            for text in batch.column(0):
                text, at = text.as_py() or "", 0
                for start, kind, end in known_secrets(text):
                    if end > at:
                        ordinary.append(text[at : max(at, start)])
                        random.append(re.split(r"[^A-Za-z0-9+/_.-]", text[start:end])[-1])
                        at = end
                ordinary.append(text[at:])
            yield pa.RecordBatch.from_arrays(
                [pa.array([" ".join(random), " ".join(ordinary)], pa.large_string()).cast(pa.string()), pa.array([True, False])],
                names=["sample", "random"],
            )

    return docs.select(text_col).mapInArrow(lean(split), "sample string, random boolean")


def train(samples: DataFrame) -> SecretModel:
    """Fit the character models on all samples (``sample``, ``random``) and the known identifiers.

    Tasks count pairs of characters; only the sums, at most one for each pair and
    label, reach the driver.  Rows with a NULL in either column are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _STATES * _STATES), np.int64)
        for batch in batches:
            for sample, random in zip(batch.column(0), batch.column(1)):
                total[int(random.as_py())] += pair_counts(sample.as_py())
        label, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label), pa.array(pair), pa.array(total[label, pair])], names=["label", "pair", "n"]
        )

    counts = (
        samples.select("sample", "random").dropna()
        .mapInArrow(lean(count), "label long, pair long, n long")
        .groupBy("label", "pair").agg(F.sum("n").alias("n"))
    )
    total = np.zeros((2, _STATES * _STATES))
    for label, pair, n in counts.collect():
        total[label, pair] = n
    identifiers = files("enrichkit.llm").joinpath("identifiers.txt").read_text("ascii")
    return SecretModel.of_counts(total[1], total[0], pair_counts(identifiers))


def secrets_in(text: str, model: SecretModel, least: float = LEAST_LOG_RATIO) -> list[tuple[int, str, int]]:
    """All findings of one text: those of a known form, and random strings apart from them."""
    found = known_secrets(text)
    random = []
    for m in _CANDIDATE.finditer(text):
        if model.score(m[0]) >= least and not any(start < m.end() and m.start() < end for start, _, end in found):
            random.append((m.start(), "random", m.end()))
    return sorted(found + random, key=lambda f: (f[0], KINDS.index(f[1])))


def find_secrets(docs: DataFrame, model: SecretModel, *, id_col: str = "doc_id", text_col: str = "text",
                 least: float = LEAST_LOG_RATIO) -> DataFrame:
    """Find the secrets of whole texts.

    Returns ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``)
    in code points with the end exclusive, ordered by place.  Texts that are NULL,
    empty or clean have an empty array; repeated rows are returned as often as they
    occur, other columns are ignored, and an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": k, "start": s, "end": e} for s, k, e in secrets_in(text.as_py() or "", model, least)]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lean(scan), f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long>>")


def redact(docs: DataFrame, model: SecretModel, *, text_col: str = "text", mark: str = "[SECRET]",
           least: float = LEAST_LOG_RATIO) -> DataFrame:
    """Replace each secret by ``mark``; findings that overlap are replaced as one.

    All rows and columns are kept, and a NULL text stays NULL.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = []
            for text in batch.column(at):
                if (text := text.as_py()) is not None:
                    parts, done = [], 0
                    for start, _, end in secrets_in(text, model, least):
                        if start >= done:
                            parts += [text[done:start], mark]
                        done = max(done, end)
                    text = "".join(parts) + text[done:]
                texts.append(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(lean(clean), docs.schema)
