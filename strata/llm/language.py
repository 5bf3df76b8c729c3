"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads a text forwards and backwards, gives every byte a probability
for each language, and a document has the mean of its bytes.  It is trained in
numpy by backpropagation through time on a bounded sample of labelled windows;
prediction reads whole texts, cut into windows that run side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from strata.llm.text_arrays import LOWER, runs_of_documents
from strata.sources.tables import read_table

SAMPLE = 1500  #: labelled windows per language that the training reads at most
UNITS = 6  #: hidden values per direction
SPAN = 64  #: bytes that a window's recurrence runs over
STEPS, BATCH, RATE = 260, 256, 0.02  #: of the training
UNDETERMINED = "und"


class Network:
    """Weights of the recurrent network and its passes over windows of bytes."""

    def __init__(self, languages: list[str], seed: int = 11):
        draw = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) * 0.3).astype(np.float32)

        self.languages = languages
        #: per direction: values that a byte adds to both gates and to the new state, and what the last state adds
        self.of_byte = [weights(256, 3 * UNITS) for _ in range(2)]
        self.of_state = [weights(UNITS, 3 * UNITS) for _ in range(2)]
        self.out, self.bias = weights(2 * UNITS, len(languages)), np.zeros(len(languages), np.float32)

    def _states(self, windows: np.ndarray, side: int, kept: list | None = None) -> np.ndarray:
        """State after every byte; ``windows`` has a row per place and a column per window.

        Gates are linear between 0 and 1, which costs no exponentials.
        """
        u, n_windows, of_state = UNITS, windows.shape[1], self.of_state[side]
        gates, fresh = np.ascontiguousarray(self.of_byte[side][:, : 2 * u] + 0.5), np.ascontiguousarray(self.of_byte[side][:, 2 * u :])
        gate_state, fresh_state = np.ascontiguousarray(of_state[:, : 2 * u]), np.ascontiguousarray(of_state[:, 2 * u :])
        states = np.zeros((len(windows), n_windows, u), np.float32)
        h = np.zeros(states.shape[1:], np.float32)
        for t in range(len(windows))[:: -1 if side else 1]:
            g = gates.take(windows[t], axis=0, mode="clip")
            g += h @ gate_state
            np.minimum(g, 1, out=g)
            np.maximum(g, 0, out=g)
            keep, reset = g[:, :u], g[:, u:]
            recalled = h @ fresh_state
            n = fresh.take(windows[t], axis=0, mode="clip")
            n += recalled * reset
            np.tanh(n, out=n)
            if kept is not None:
                kept.append((t, h, g, recalled, n))
            new = np.subtract(h, n, out=states[t])
            new *= keep
            new += n
            h = new
        return states

    def probabilities(self, windows: np.ndarray, kept: tuple[list, list] | None = None) -> np.ndarray:
        """Probability of each language at every place of every window."""
        both = np.concatenate([self._states(windows, side, kept and kept[side]) for side in (0, 1)], 2)
        p = both.reshape(-1, 2 * UNITS) @ self.out + self.bias
        np.exp(np.minimum(p, 80, out=p), out=p)
        p /= (p @ np.ones(p.shape[1], np.float32))[:, None]
        if kept:
            kept[0].append(both)
        return p.reshape(*windows.shape, -1)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy over all places, in the order of ``weights``."""
        u, kept = UNITS, ([], [])
        error = self.probabilities(windows, kept)
        both = kept[0].pop()
        error[:, np.arange(len(labels)), labels] -= 1
        error /= windows.size
        flat = error.reshape(-1, error.shape[2])
        from_out = error @ self.out.T
        by_byte, by_state = [], []
        one_hot = np.zeros((256, windows.size), np.float32)
        one_hot[windows.ravel(), np.arange(windows.size)] = 1
        for side in (0, 1):
            inputs = np.zeros((*windows.shape, 3 * u), np.float32)
            d_state, dh = np.zeros_like(self.of_state[side]), np.zeros((windows.shape[1], u), np.float32)
            for t, h, g, recalled, n in reversed(kept[side]):
                dh += from_out[t][:, side * u : (side + 1) * u]
                keep, reset = g[:, :u], g[:, u:]
                dn = dh * (1 - keep) * (1 - n * n)
                dg = np.concatenate([dh * (h - n), dn * recalled], 1) * ((g > 0) & (g < 1))
                through = np.concatenate([dg, dn * reset], 1)
                inputs[t] = np.concatenate([dg, dn], 1)
                d_state += h.T @ through
                dh = dh * keep + through @ self.of_state[side].T
            by_byte.append(one_hot @ inputs.reshape(-1, 3 * u))
            by_state.append(d_state)
        return [*by_byte, *by_state, both.reshape(-1, 2 * u).T @ flat, flat.sum(0)]

    def weights(self) -> list[np.ndarray]:
        return [*self.of_byte, *self.of_state, self.out, self.bias]

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 5) -> None:
        """Fit to labelled windows (one per row) with Adam."""
        draw, weights = np.random.default_rng(seed), self.weights()
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, STEPS + 1):
            chosen = draw.integers(0, len(windows), BATCH)
            begin = int(draw.integers(0, windows.shape[1] - SPAN + 1))
            batch = np.ascontiguousarray(windows[chosen, begin : begin + SPAN].T)
            rate = RATE * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for w, m, s, d in zip(weights, mean, square, self.gradients(batch, labels[chosen]), strict=True):
                m += 0.1 * (d - m)
                s += 0.01 * (d * d - s)
                w -= rate * m / (np.sqrt(s) + 1e-8)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each window's bytes, whether they count, and the window's document.

    A document's last window reaches back to be full; bytes that the window
    before holds count once.  Documents shorter than a window are followed by
    bytes that don't count.
    """
    size = np.diff(offsets)
    n = -(-size // SPAN)
    doc = np.repeat(np.arange(len(size)), n)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    wanted = nth * SPAN
    start = np.minimum(wanted, np.maximum(size[doc] - SPAN, 0))
    at = start[:, None] + np.arange(SPAN)
    return offsets[doc][:, None] + at, (at >= wanted[:, None]) & (at < size[doc][:, None]), doc


def _predict(network: Network, returned: list[str]) -> Callable:
    """Add language and score to the ``returned`` columns of each batch."""
    languages = np.array([*network.languages, UNDETERMINED])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((batch.num_rows, len(languages) - 1))
            for first, data, offsets in runs_of_documents(batch.column("text"), 1 << 18):
                places, counts, doc = _windows(data, offsets)
                if not len(doc):
                    continue
                inside = np.minimum(places, len(data) - 1)
                read = np.where(counts | (places < offsets[doc + 1][:, None]), LOWER[data[inside]], 0x20)
                p = network.probabilities(np.ascontiguousarray(read.T))
                by_window = np.einsum("twc,wt->wc", p, counts.astype(np.float32))
                np.add.at(totals, first + doc, by_window)
            share = totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)
            best = np.where(batch["lettered"].to_numpy(zero_copy_only=False), share.argmax(1), -1)
            score = np.where(best < 0, 0.0, share.max(1))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, returned), pa.array(languages[best].tolist(), pa.string()), pa.array(score)],
                [*returned, "language", "score"],
            )

    return run


def train_network(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Network | None:
    """A network fitted to at most ``SAMPLE`` windows per language of ``labelled``.

    The windows come from the texts of smallest hashed id, the same in every
    run.  Rows without text or language are ignored; None if there are no others.
    """
    usable = labelled.select(F.xxhash64(id_col).alias("draw"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    # hashed ids are even, so so many rows lie below this share of their range
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.2 * SAMPLE / n))])
    drawn = usable.where(F.col("draw") / 2.0**64 + 0.5 <= share[F.col("lang")]).where(_lettered(F.col("text")))
    span = 4 * SPAN
    begin = (F.pmod(F.col("draw"), F.greatest(F.lit(1), F.length("text") - span + 1)) + 1).cast("int")
    rows = sorted(drawn.select("lang", "draw", F.substring("text", begin, F.lit(span)).alias("text")).collect())
    languages, taken = sorted(counts), dict.fromkeys(counts, 0)
    windows, labels = [], []
    for row in rows:
        taken[row.lang] += 1
        if taken[row.lang] <= SAMPLE:
            text = row.text.encode()
            windows.append((text * (span // max(1, len(text)) + 1))[:span])
            labels.append(languages.index(row.lang))
    network = Network(languages)
    if windows:
        # every language is equally frequent in training
        order = np.argsort(labels, kind="stable")
        share_of = np.bincount(labels, minlength=len(languages))
        often = np.repeat(order, (max(share_of) // np.maximum(share_of, 1))[np.array(labels)[order]])
        network.train(LOWER[np.frombuffer(b"".join(windows), np.uint8).reshape(-1, span)][often], np.array(labels)[often])
    return network


def _lettered(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def languages(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``language`` and ``score`` of each row's whole text.

    The score is the language's mean probability over all bytes.  Texts that are
    null or have no letter are ``und`` with score 0, as is everything without a
    network.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), _lettered(F.col(text_col)).alias("lettered"), F.col(text_col).alias("text"))
    if network is None:
        return texts.select("id", F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(_predict(network, ["id"]), f"id {texts.schema['id'].dataType.simpleString()}, language string, score double")


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training to measure accuracy."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, trained on three quarters of them."""
    docs = read_table(spark, root, "documents")
    network = train_network(docs.where(~held_out(F.col("doc_id"))))
    return languages(docs, network).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def documents_with_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents whose language can be told; null texts and those without letters go."""
    network = train_network(docs.where(~held_out(F.col("doc_id"))))
    if network is None:
        return docs.where(_lettered(F.col("text")))
    # names of their own keep the documents' columns apart from the prediction's
    own = [f"column{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*own)
    text = F.col(own[docs.columns.index("text")])
    schema = StructType([*plain.schema, StructField("language", StringType()), StructField("score", DoubleType())])
    told = plain.withColumns({"lettered": _lettered(text), "text": text}).mapInArrow(_predict(network, own), schema)
    return told.where(F.col("language") != UNDETERMINED).drop("language", "score").toDF(*docs.columns)
