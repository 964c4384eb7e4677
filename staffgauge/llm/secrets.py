"""Finding secrets in texts: known patterns, and strings that look random.

Two Markov models of character pairs are learnt from all documents: one from
strings that a known pattern marks as secret, one from all others that do not look
random.  A string of any length is taken for a secret when the first explains it far
better.  What a known pattern marks is cut out first, and what is left around it is
judged by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgauge.llm.text import byte_table, text_slices, word_spans

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

_SYMBOLS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_CANDIDATE = byte_table(_SYMBOLS)
#: The first model of ordinary words is learnt from strings of fewer characters, since
#: encoded data is long; the second from all strings that the first does not find random.
LONG = 20
#: The log-likelihood ratio from which a string counts as random.
LEAST = 12.0
#: An ordinary word goes on as pairs of characters did in others, else as their kinds did
#: (small and capital letters, digits, marks), else by chance.
SHARES = 0.9, 0.09, 0.01
_KINDS = np.stack([byte_table(x) for x in (_SYMBOLS[:26], _SYMBOLS[26:52], _SYMBOLS[52:62], _SYMBOLS[62:])], 1)
SPANS = "array<struct<kind: string, start: int, end: int>>"


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Spans that a pattern marks: start, place of the kind, end, value."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def _pairs(text: np.ndarray) -> np.ndarray:
    return text[:-1].astype(np.int32) * 256 + text[1:]


def _set_apart(text: np.ndarray, offsets: np.ndarray) -> tuple[list[list[tuple]], np.ndarray, np.ndarray]:
    """Each row's known secrets, the bytes of all rows with spaces in their place, and where each character begins."""
    raw, rest = text.tobytes(), text.copy()
    begins = np.flatnonzero(text & 0xC0 != 0x80)
    firsts = np.searchsorted(begins, offsets[:-1]).tolist()
    bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    known = [known_secrets(raw[a:b].decode()) for a, b in bounds]
    for first, found in zip(firsts, known, strict=True):
        for start, _, end, _ in found:
            at = begins[first + start]
            rest[at : at + end - start] = 0x20  # known secrets are ASCII
    return known, rest, begins


def _scores(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(ratios[_pairs(text)])])
    return sums[ends - 1] - sums[starts]


def _count_pairs(ratios: np.ndarray | None):
    """How often each pair of characters comes in known secrets and in ordinary words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 65536), np.int64)
        for batch in batches:
            for _, text, offsets in text_slices(batch.column("text")):
                known, rest, _ = _set_apart(text, offsets)
                for *_, value in (x for found in known for x in found):
                    np.add.at(counts[0], _pairs(np.frombuffer(value.encode(), np.uint8)), 1)
                starts, ends, _ = word_spans(rest, offsets, _CANDIDATE)
                if ratios is None:
                    ordinary = ends - starts < LONG
                else:
                    ordinary = _scores(rest, starts, ends, ratios) < LEAST
                edges = np.zeros(len(rest) + 1, np.int8)
                edges[starts[ordinary]] += 1
                edges[ends[ordinary] - 1] -= 1  # no pair starts at a word's last character
                inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
                counts[1] += np.bincount(_pairs(rest)[inside[:-1]], minlength=65536)
        model, pair = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(model.astype(np.int32)), pa.array(pair.astype(np.int32)), pa.array(counts[model, pair])],
            ["model", "pair", "n"],
        )

    return count


def train_models(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of random string to ordinary word for each pair of characters.

    Learnt from every row of ``docs``, in two passes.  At most two counts for each pair of
    bytes reach the driver.  Known secrets are often hexadecimal only, so half of the first
    model is uniform over all symbols.  Without any text nothing looks random.
    """
    inside, even, ratios = np.outer(_CANDIDATE, _CANDIDATE), 1 / len(_SYMBOLS), None
    for _ in range(2):
        counts = np.zeros((2, 65536))
        counted = docs.select("text").mapInArrow(_count_pairs(ratios), "model int, pair int, n long")
        for model, pair, n in counted.groupBy("model", "pair").agg(F.sum("n")).collect():
            counts[model, pair] = n
        secret, word = counts.reshape(2, 256, 256) * inside
        seen = secret.sum(1, keepdims=True)
        secret = np.where(seen > 0, (secret / np.maximum(seen, 1) + even) / 2, even)
        turns = _KINDS.T @ word @ _KINDS + 1
        alike = _KINDS @ (turns / turns.sum(1, keepdims=True) / _KINDS.sum(0)) @ _KINDS.T
        word = (word + 1) / (word.sum(1, keepdims=True) + len(_SYMBOLS))
        word = SHARES[0] * word + SHARES[1] * alike + SHARES[2] * even
        ratios = np.where(inside, np.log(secret / word), 0).ravel()
    return ratios


def _find(column: pa.Array, ratios: np.ndarray, least: float) -> Iterator[list[tuple]]:
    """For each text its secrets: known ones, and random strings in what they leave."""
    for _, text, offsets in text_slices(column):
        known, rest, begins = _set_apart(text, offsets)
        starts, ends, rows = word_spans(rest, offsets, _CANDIDATE)
        hits = np.flatnonzero(_scores(rest, starts, ends, ratios) >= least)
        spans = [[(a, k, b) for a, k, b, _ in found] for found in known]
        owner = np.searchsorted(rows, hits, "right") - 1
        first = np.searchsorted(begins, starts[hits]) - np.searchsorted(begins, offsets[owner])
        for i, a, size in zip(owner.tolist(), first.tolist(), (ends - starts)[hits].tolist(), strict=True):
            spans[i].append((a, 3, a + size))
        for found in spans:
            yield [(KINDS[k], a, b) for a, k, b in sorted(found)]


def find_secrets(docs: DataFrame, ratios: np.ndarray, least: float = LEAST) -> DataFrame:
    """The secrets of each whole text, as code point spans in order of their start.

    One row for each row of ``docs``, of which ``doc_id`` and ``text`` are read.
    ``least`` is the log-likelihood ratio from which a string counts as random.
    A null or empty text has no spans.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in found]
                for found in _find(batch.column("text"), ratios, least)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"]
            )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, ratios: np.ndarray, least: float = LEAST) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``; other texts stay as they are.

    A column ``n_chars``, if there is one, follows the new text.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, changed = batch.column("text").to_pylist(), False
            for i, found in enumerate(_find(batch.column("text"), ratios, least)):
                if not found:
                    continue
                kept, at, changed = [], 0, True
                for _, a, b in found:
                    if b > at:
                        kept += [texts[i][at:a], "[secret]"] if a >= at else []
                        at = b
                texts[i] = "".join(kept) + texts[i][at:]
            if changed:
                names = batch.schema.names
                new = {"text": pa.array(texts, batch.column("text").type)}
                if "n_chars" in names:
                    sizes = [None if x is None else len(x) for x in texts]
                    new["n_chars"] = pa.array(sizes, batch.column("n_chars").type)
                batch = pa.RecordBatch.from_arrays(
                    [new.get(x, batch.column(i)) for i, x in enumerate(names)], names
                )
            yield batch

    return docs.mapInArrow(redact, docs.schema)


def secrets_digest(found: DataFrame) -> DataFrame:
    """Counts by kind and the spans as text; the known ones also as a checksum."""

    def joined(spans):
        return F.concat_ws(
            ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        )

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def run_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents, with models learnt from all of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return secrets_digest(find_secrets(docs, train_models(docs)))
