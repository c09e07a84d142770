"""Quality rules by compressibility: repetitive text shrinks too well, noise hardly at all."""

from __future__ import annotations

from pyspark.sql import DataFrame

from suara.llm.frames import with_text_columns
from suara.llm.words import n_repeated_words, split_words

#: (size in bytes below which the band holds, least ratio, least ratio for other scripts,
#: greatest ratio) of plain size to zstandard size. The least ratio lies 4 to 8 percent below the
#: lowest of prose in Latin letters at the band's lower end (1.22 at 256 bytes, 1.79 at 2 kB, 2.34
#: at 16 kB). So base64 fails from 256 bytes on, random letters from 2 kB and hexadecimal digits
#: from 4 kB; shorter ones of these compress like prose. Scripts of many characters compress less
#: and have looser limits. Under 256 bytes the frame's own bytes hide the lower end.
BANDS = (
    (256, 0.0, 0.0, 3.0),
    (384, 1.15, 0.9, 3.0),
    (512, 1.25, 0.9, 3.0),
    (1024, 1.28, 0.9, 3.0),
    (2048, 1.48, 1.2, 3.2),
    (4096, 1.72, 1.2, 3.2),
    (8192, 1.93, 1.4, 3.5),
    (16384, 2.05, 1.4, 3.5),
    (65536, 2.15, 1.5, 3.8),
    (float("inf"), 2.15, 1.5, 4.5),
)
#: Bytes a character from which a text counts as one in another script.
OTHER_SCRIPT = 1.25
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25
LEVEL = 3
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
ADDED = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def band_of(size: int, other_script: bool) -> tuple[float, float]:
    """The least and greatest ratio allowed for a text of ``size`` bytes."""
    return next((other if other_script else low, high) for below, low, other, high in BANDS if size < below)


def apply_quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Judge each whole text; add its counts, ratios and the verdict ``kept``.

    A text fails the base rules (``base_failed``) with fewer than ``min_words`` words or
    with more than ``max_repeat_percent`` percent of its words in repeated five-word
    windows. It fails the compression bands when its ratio of plain to zstandard size lies
    outside the band for its length and script, or when over a quarter of its 4 KiB chunks do.
    ``ratio`` is null for an empty text, ``bad_chunks`` is the share of failing chunks (0
    for a text no longer than one chunk). A null text counts as empty and is not kept.
    Repeated rows are judged alike; an input column named like an added one is replaced.
    """

    def make():
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=LEVEL).compress

        def outside(data: bytes, other_script: bool) -> tuple[float, bool]:
            ratio = len(data) / len(squeeze(data))
            low, high = band_of(len(data), other_script)
            return ratio, not low <= ratio <= high

        def judge(text: str | None) -> tuple:
            text = text or ""
            data, words = text.encode(), split_words(text)
            lines = [x for x in data.split(b"\n") if x.strip()]
            repeated = n_repeated_words(words, 5)
            failed = len(words) < min_words or 100 * repeated > max_repeat_percent * len(words)
            ratio, odd, bad = None, False, 0.0
            other = len(data) > OTHER_SCRIPT * len(text)
            if data:
                ratio, odd = outside(data, other)
            if len(data) > CHUNK_BYTES:
                # The last chunk ends with the text and so overlaps the one before it.
                starts = [*range(0, len(data) - CHUNK_BYTES, CHUNK_BYTES), len(data) - CHUNK_BYTES]
                bad = sum(outside(data[s : s + CHUNK_BYTES], other)[1] for s in starts) / len(starts)
            return (
                len(words),
                len(text) - sum(map(text.count, WHITE)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated,
                ratio,
                bad,
                failed,
                not (failed or odd or bad > MAX_BAD_CHUNKS),
            )

        names = [part.split()[0] for part in ADDED.split(", ")]
        return lambda texts: dict(zip(names, zip(*map(judge, texts))))

    return with_text_columns(docs, text_col, ADDED, make, keep)
