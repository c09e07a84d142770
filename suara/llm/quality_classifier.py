"""Quality classifier: a small convolutional network over bytes, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suara.llm.frames import sample_by_hash, with_text_columns

CHUNK = 512
WIDTH = 5
DEPTH = 4
FILTERS = 24
#: Chunks convolved at once, so that a block stays in the processor's cache.
CHUNKS_AT_ONCE = 32


def chunks_of(text: str | None) -> np.ndarray:
    """The text's bytes in rows of ``CHUNK`` that overlap so that no filter window is cut.

    The last chunk ends with the text. A shorter text is filled up with zero bytes.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < CHUNK:
        data = np.pad(data, (0, CHUNK - len(data)))
    starts = np.r_[np.arange(0, len(data) - CHUNK, CHUNK - WIDTH + 1), len(data) - CHUNK].astype(np.int64)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


@dataclass
class ByteNetwork:
    """Byte embeddings, filters over ``WIDTH`` bytes, and weights of the pooled responses.

    Each chunk is max-pooled to one response per filter. The mean and the greatest of the
    chunks' responses give the document's probability.
    """

    embedding: np.ndarray
    filters: np.ndarray
    offset: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pooled response of each filter in each chunk, and the place it comes from."""
        seen = self.embedding[chunks]
        windows = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, axis=1)
        flat = windows.reshape(-1, DEPTH * WIDTH) @ self.filters
        flat = flat.reshape(len(chunks), -1, self.filters.shape[1])
        places = flat.argmax(axis=1)
        best = np.take_along_axis(flat, places[:, None], axis=1)[:, 0]
        return np.maximum(best + self.offset, 0), places

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """As ``respond`` without the places, in blocks."""
        out = []
        for at in range(0, len(chunks), CHUNKS_AT_ONCE):
            part = chunks[at : at + CHUNKS_AT_ONCE]
            windows = np.lib.stride_tricks.sliding_window_view(self.embedding[part], WIDTH, axis=1)
            flat = windows.reshape(-1, DEPTH * WIDTH) @ self.filters
            out.append(flat.reshape(len(part), -1, self.filters.shape[1]).max(axis=1))
        return np.maximum(np.concatenate(out) + self.offset, 0)

    def score(self, texts: list) -> np.ndarray:
        """Probability of good quality for each whole text."""
        parts = [chunks_of(t) for t in texts]
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        found = self.pooled(np.concatenate(parts))
        mean = np.add.reduceat(found, starts) / np.array([*map(len, parts)])[:, None]
        features = np.concatenate([mean, np.maximum.reduceat(found, starts)], axis=1)
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30).astype(np.float64)))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_label: int, max_bytes: int, id_col: str, text_col: str, label_col: str
) -> list:
    """(label, text) of up to ``per_label`` rows a label, chosen by hash, of texts up to ``max_bytes``.

    The ids are chosen before the texts are looked up, so only that many ids are broadcast
    and no text is shuffled. Where ids repeat among the documents, texts are chosen again.
    """
    ids = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    ids = ids.select(F.col(label_col).cast("int").alias("label"), F.col(id_col).alias("id"))
    chosen = F.broadcast(sample_by_hash(ids, "label", "id", per_label))
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).where(F.octet_length("text") <= max_bytes)
    first = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("text"), "text"))
    found = rows.join(chosen, "id").select("label", "text").distinct().withColumn("rank", first)
    return sorted((r.label, r.text) for r in found.where(F.col("rank") <= per_label).collect())


def train_quality_network(
    rows: list[tuple[int, str]], good_share: float, epochs: int = 6, batch: int = 16, rate: float = 0.01, seed: int = 0
) -> ByteNetwork:
    """Fit (label, text) pairs by mini-batch gradient descent with per-weight step sizes.

    ``good_share`` is the share of label 1 among all rows that the sample stands for; rows
    are weighted to it, so scores are probabilities there and not in the balanced sample.
    """
    rng = np.random.default_rng(seed)
    f32 = np.float32
    net = ByteNetwork(
        rng.normal(0, 0.5, (256, DEPTH)).astype(f32),
        rng.normal(0, 0.3, (DEPTH * WIDTH, FILTERS)).astype(f32),
        np.zeros(FILTERS, f32),
        np.zeros(2 * FILTERS, f32),
        np.zeros(1, f32),
    )
    labels = np.array([label for label, _ in rows], f32)
    if not len(rows):
        return net
    share = float(labels.mean())
    weight = np.where(labels > 0, good_share / max(share, 1e-6), (1 - good_share) / max(1 - share, 1e-6))
    parts = [chunks_of(text) for _, text in rows]
    values = [net.embedding, net.filters, net.offset, net.weights, net.bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    steps, total = 0, epochs * -(-len(rows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            slopes = [np.zeros_like(v) for v in values]
            for i in order[at : at + batch]:
                _add_slopes(net, parts[i], labels[i], weight[i] / batch, slopes)
            steps += 1
            now = rate * (1 - steps / (total + 1))
            for value, slope, m, v in zip(values, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                value -= now * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-7)
    return net


def _add_slopes(net: ByteNetwork, chunks: np.ndarray, label: float, weight: float, slopes: list) -> None:
    found, places = net.respond(chunks)
    top = found.argmax(axis=0)
    features = np.concatenate([found.mean(axis=0), found.max(axis=0)])
    chance = 1 / (1 + np.exp(-np.clip(features @ net.weights + net.bias[0], -30, 30)))
    error = weight * (chance - label)
    slopes[3] += error * features
    slopes[4] += error
    back = np.repeat(error * net.weights[None, :FILTERS] / len(chunks), len(chunks), axis=0)
    back[top, np.arange(FILTERS)] += error * net.weights[FILTERS:]
    back *= found > 0
    slopes[2] += back.sum(axis=0)
    # Only the window that a filter's pooled response comes from has a slope.
    reach = places[:, :, None] + np.arange(WIDTH)
    seen = chunks[np.arange(len(chunks))[:, None, None], reach]
    inputs = np.swapaxes(net.embedding[seen], 2, 3).reshape(len(chunks), FILTERS, -1)
    slopes[1] += np.einsum("cf,cfk->kf", back, inputs)
    spread = back[:, :, None] * net.filters.T[None]
    np.add.at(slopes[0], seen.reshape(-1), np.swapaxes(spread.reshape(len(chunks), FILTERS, DEPTH, WIDTH), 2, 3).reshape(-1, DEPTH))


def classify_quality(
    docs: DataFrame, net: ByteNetwork, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that a whole text is of good quality.

    A null text scores like an empty one. Repeated rows score alike; an input column named
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(net))

    def make():
        net = ByteNetwork(**shared.value)

        def score(texts: list) -> dict:
            # Few texts at once: their chunks are held together.
            return {"score": np.concatenate([net.score(texts[i : i + 50]) for i in range(0, len(texts), 50)])}

        return score

    return with_text_columns(docs, text_col, "score double", make, keep)
