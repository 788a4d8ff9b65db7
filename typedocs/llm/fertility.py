"""Quality rules from tokeniser fertility.

A public vocabulary fits the text it was made for. Text of another kind, such
as capitals, markup or symbols between words, breaks into more and shorter
tokens or into single bytes, and repeated text uses few tokens over and over.
Three measures show it: characters per token, the share of byte-fallback tokens
and the entropy of the tokens, as a share of the most that so many tokens can
have. What is usual differs between languages, so each language (or script,
where the language is not given) has bands of its own, set around the median of
all its documents.

A vocabulary made for one language hardly tells junk from text in another, so a
text is measured with several, and each has its own bands. Longer texts repeat
more of their tokens, so the entropy share is judged against a line over the
logarithm of the token count, not against one value for all lengths.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from typedocs.llm.texts import WHITE_SPACE, map_texts, written
from typedocs.llm.word_tokens import groups, open_pieces, piece_bpe, rank_bpe

SYMBOLS = b"#*$%&|<>"
#: A document is rejected beyond so many median absolute deviations from the median of its language.
TOLERANCE = 6.0
#: A text of so many tokens has bands wider by the square root of two.
SHORT_TOKENS = 150
#: Least half-width of the bands: characters per token, byte share, entropy share.
LEAST_WIDTH = {"chars_per_token": 0.15, "byte_share": 0.05, "entropy_share": 0.03}
#: First bytes of UTF-8 characters by script; ASCII letters and other first bytes below 0xCE are Latin.
SCRIPTS = {"greek": range(0xCE, 0xD0), "cyrillic": range(0xD0, 0xD4), "hebrew": range(0xD6, 0xD8), "arabic": range(0xD8, 0xDC), "indic": range(0xE0, 0xE2), "cjk": range(0xE3, 0xEE)}
MEASURES = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_tokens bigint, chars_per_token double, byte_share double, entropy_share double, band string"
)


def script(byte_counts: np.ndarray) -> str:
    """The script with most characters, from counts of the text's bytes."""
    found = {name: int(byte_counts[list(codes)].sum()) for name, codes in SCRIPTS.items()}
    latin = int(byte_counts[65:91].sum() + byte_counts[97:123].sum() + byte_counts[0xC3:0xCE].sum())
    name = max(found, key=found.__getitem__)
    return name if found[name] > latin else "latin"


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that the text has twice or more, the first included."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    covered = np.zeros(len(words), bool)
    for starts in (order[1:][same], order[:-1][same]):
        for k in range(3):
            covered[starts + k] = True
    return int(covered.sum())


def fit(tokens: np.ndarray, chars: int) -> tuple[int, float | None, float | None]:
    """Number of ``tokens``, characters per token and entropy share."""
    n = len(tokens)
    share = np.array(list(Counter(tokens.tolist()).values())) / max(n, 1)
    return n, chars / n if n else None, -float((share * np.log2(share)).sum()) / math.log2(n) if n > 1 else None


def measure(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = None, rank_paths: tuple[str, ...] = ()
) -> DataFrame:
    """Fertility of every whole text, with plain counts of words, symbols and repeats.

    A null text counts as empty: no words, no tokens, and null measures. Without
    a language the band is the text's script. Repeated rows are measured each.
    Each further vocabulary, a file of ``rank_paths``, adds ``n_tokens``,
    ``chars_per_token`` and ``entropy_share`` with its number from 2 on.
    """

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        tokens, model, further = piece_bpe(model_path), open_pieces(model_path), [rank_bpe(path) for path in rank_paths]
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        for ids, texts, *langs in batches:
            for part in groups(texts):
                split = [text.split() for text in texts[part]]
                for vocabulary in (tokens, *further):
                    vocabulary.learn(split)
                rows = []
                for i, text, words, lang in zip(ids[part], texts[part], split, langs[0][part] if langs else [None] * len(split), strict=True):
                    own = np.frombuffer(tokens.ids(words), "<u4")
                    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                    chars = len(text) - int(counts[list(WHITE_SPACE)].sum() + counts[0x80:0xC0].sum())
                    n, per_token, entropy = fit(own, chars)
                    rows.append((
                        i, len(words), chars, int(counts[list(SYMBOLS)].sum()), repeated_lines(text), repeated_words(words),
                        n, per_token, float(is_byte[own].mean()) if n else None, entropy, lang or script(counts),
                        *[x for vocabulary in further for x in fit(np.frombuffer(vocabulary.ids(words), "<u4"), chars)],
                    ))
                yield list(zip(*rows, strict=True))

    schema = MEASURES + "".join(f", n_tokens_{k} bigint, chars_per_token_{k} double, entropy_share_{k} double" for k in range(2, len(rank_paths) + 2))
    return map_texts(docs, work, schema, id_col, text_col, (lang_col,) if lang_col else ())


def bands(measured: DataFrame, judged: Column, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per language or script, from its ``judged`` documents.

    For each measure the median and the half-width of the band; for entropy
    shares also the ``slope`` over the logarithm of the token count, and the
    median is that of what remains.
    """
    found = measured.where(judged)
    widths = {m: next(least for kind, least in LEAST_WIDTH.items() if m.startswith(kind)) for m in measured.columns if m.startswith(tuple(LEAST_WIDTH))}
    slopes = [F.coalesce(F.regr_slope(m, _log_tokens(m)), F.lit(0.0)).alias(f"{m}_slope") for m in widths if m.startswith("entropy")]
    # Written tables are of known size: Spark sends a small one to the documents, not a large language to one task.
    slopes = written(found.groupBy("band").agg(*slopes), "slopes")
    medians = found.join(slopes, "band").groupBy("band").agg(*[F.percentile_approx(_level(m), 0.5).alias(f"{m}_median") for m in widths])
    medians = written(medians.join(slopes, "band"), "medians")
    spread = [F.percentile_approx(F.abs(_level(m) - F.col(f"{m}_median")), 0.5).alias(f"{m}_width") for m in widths]
    wide = [F.greatest(F.col(f"{m}_width") * tolerance, F.lit(least)).alias(f"{m}_width") for m, least in widths.items()]
    return medians.join(found.join(medians, "band").groupBy("band").agg(*spread).select("band", *wide), "band")


def _log_tokens(measure: str) -> Column:
    return F.log2(F.greatest(F.col(measure.replace("entropy_share", "n_tokens")), F.lit(1)))


def _level(measure: str) -> Column:
    """The measure, without what the number of tokens explains."""
    return F.col(measure) - F.col(f"{measure}_slope") * _log_tokens(measure) if measure.startswith("entropy") else F.col(measure)


def fertility_rules(
    docs: DataFrame, model_path: str, lang_col: str | None = "lang", least_words: int = 50, most_repeated: int = 50, rank_paths: tuple[str, ...] = ()
) -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated three-word windows. Other
    documents are kept if their measures lie in the bands of their language:
    byte share not above, entropy not below by any vocabulary, and characters
    per token inside by at least one, as another may only lack the text's words.
    """
    measured = measure(docs, model_path, lang_col=lang_col, rank_paths=rank_paths)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = written(measured.withColumn("base_failed", failed), "fertility")
    # Measures of short texts scatter more, so their bands are wider.
    wider = F.sqrt(1 + F.lit(SHORT_TOKENS) / F.greatest("n_tokens", F.lit(1)))
    off = lambda m: (_level(m) - F.col(f"{m}_median")) / (F.col(f"{m}_width") * wider)
    numbers = ["", *[f"_{k}" for k in range(2, len(rank_paths) + 2)]]
    usual_length = reduce(Column.__or__, [F.abs(off(f"chars_per_token{k}")) <= 1 for k in numbers])
    varied = reduce(Column.__and__, [off(f"entropy_share{k}") >= -1 for k in numbers])
    inside = usual_length & (off("byte_share") <= 1) & varied
    judged = measured.join(written(bands(measured, ~F.col("base_failed")), "bands"), "band", "left")
    return judged.select(*measured.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
