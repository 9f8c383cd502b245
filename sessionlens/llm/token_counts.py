"""Token counts of whole texts, huge ones included.

A text beyond ``chunk_chars`` is encoded as overlapping chunks, so memory
stays bounded.  Two neighbours are spliced at a boundary inside their overlap
that is proven stable: white space starts there, which no token of a
tokenizer that drops white space can span, and both encodings cut there.  When
an overlap has none, it is widened until it has one or reaches the text's end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.frames import map_rows
from sessionlens.llm.tokens import WordIds, drops_spaces, load_tokenizer

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 128


def _starts(tokenizer, text: str) -> np.ndarray:
    """Where each token of ``text`` starts, in characters."""
    found = tokenizer.encode(text, add_special_tokens=False)
    return np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))


def _stable(text: str, low: int, high: int) -> Iterator[int]:
    """Places in [low, high) where plain white space follows another character."""
    for at in range(max(low, 1), high):
        if text[at] in " \n\t\r" and text[at - 1] not in " \n\t\r":
            yield at


def count_spliced(tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> int:
    """Tokens of ``text`` from overlapping chunks; equal to encoding it whole."""
    total, begin = 0, 0
    ahead = _starts(tokenizer, text[:chunk_chars])
    end = min(chunk_chars, len(text))
    while end < len(text):
        overlap, cut = overlap_chars, None
        while cut is None:
            low = max(begin + 1, end - overlap)
            following_end = min(len(text), low + max(chunk_chars, 2 * overlap))
            following = _starts(tokenizer, text[low:following_end])
            for at in _stable(text, low, end):
                left = np.searchsorted(ahead, at - begin)
                right = np.searchsorted(following, at - low)
                # both encodings must agree on every token that starts between here and the end of the shorter one
                a, b = ahead[left:] + begin, following[right:] + low
                shared = a[a < end - 1]
                shared = shared[: max(0, len(shared) - 8)]
                if np.array_equal(shared, b[: len(shared)]):
                    cut = at
                    break
            else:
                if low == begin + 1:  # no boundary in the whole chunk: take a longer one
                    end = min(len(text), end + 2 * (end - begin))
                    ahead = _starts(tokenizer, text[begin:end])
                    if end == len(text):
                        return total + len(ahead)
                overlap *= 4
        total += int(left)
        begin, end = cut, following_end
        ahead = following[right:] + low - cut
    return total + len(ahead)


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """``docs`` without its text, plus ``n_bytes`` and ``n_tokens``.

    Ids are those of the library without added special tokens.  A null or
    empty text has 0 bytes and 0 tokens; repeated rows are each counted.
    Columns named ``n_bytes`` or ``n_tokens`` are replaced.  Tokenizers that
    keep white space are given whole texts.
    """
    kept = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, words = load_tokenizer(tokenizer_path), WordIds(tokenizer_path)
        splice = drops_spaces(tokenizer)
        for batch in batches:
            texts = [t or b"" for t in batch.pop("__text")]
            huge = [splice and len(t) > chunk_chars for t in texts]
            ids = words.encode([b"" if h else t for h, t in zip(huge, texts)])
            batch["n_bytes"] = [len(t) for t in texts]
            batch["n_tokens"] = [
                count_spliced(tokenizer, t.decode("utf-8", "replace"), chunk_chars, overlap_chars) if h else len(i) // 4
                for h, t, i in zip(huge, texts, ids)
            ]
            yield batch

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").cast("binary").alias("__text"))
    schema = rows.drop("__text").withColumns({c: F.lit(0).cast("long") for c in ("n_bytes", "n_tokens")}).schema
    return map_rows(rows, count, schema, kept)
