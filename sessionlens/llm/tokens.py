"""Fast, exact token ids of whole texts inside Spark tasks.

A tokenizer that drops white space never forms a token across it, so the ids
of a text are the ids of its words in a row.  :class:`WordIds` therefore asks
the library only for words it has not met lately and joins the remembered ids.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

#: A comma or full stop between a letter or digit and white space is a piece of its own.
#: Not so after a capital I with a dot, whose lower case ends with a combining dot.
_ENDS = re.compile(r"[.,](?<=[^\W_\u0130].)(?=\s|\Z)")
_PROBES = ("a b", " a", "a  b\n", "it's 't x", "1 2", "! !", "a\tb, c.")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in the ``.json`` file at ``path``, once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def drops_spaces(tokenizer) -> bool:
    """Whether the tokenizer's first cut leaves white space out of every piece."""
    cut = tokenizer.pre_tokenizer
    if cut is None:
        return False
    encode = lambda s: tokenizer.encode(s, add_special_tokens=False).ids
    for probe in _PROBES:
        if any(probe[a:b] != probe[a:b].strip() for _, (a, b) in cut.pre_tokenize_str(probe)):
            return False
        if encode(probe) != [i for word in probe.split() for i in encode(word)]:
            return False
    return True


def letters_only(tokenizer):
    """A quicker tokenizer with equal ids for lower-case words of letters alone.

    Such words pass an NFC, white-space and lower-case normaliser unchanged and
    are one piece for a pattern with ``[\\p{L}]+``, so only the merges are left
    to do.  The second value tells for each id whether it ends a word.  None
    when the tokenizer isn't built that way.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    made = json.loads(tokenizer.to_str())
    steps = (made["normalizer"] or {}).get("normalizers", [])
    cuts = (made["pre_tokenizer"] or {}).get("pretokenizers", [])
    ending = made["model"].get("end_of_word_suffix")
    if not ending or [x["type"] for x in steps] != ["NFC", "Replace", "Lowercase"]:
        return None
    if [x["type"] for x in cuts] != ["Split", "ByteLevel"] or "|[\\p{L}]+|" not in cuts[0]["pattern"].get("Regex", ""):
        return None
    quick = Tokenizer(tokenizer.model)
    quick.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith(ending)]] = True
    return quick, ends


class _Known(dict):
    """Ids by word; words that it lacks are noted in ``missed`` and give None."""

    missed: list[bytes]

    def __missing__(self, word: bytes) -> None:
        self.missed.append(word)


class WordIds:
    """Ids of texts as little-endian unsigned 32-bit numbers.

    ``limit`` bounds the remembered words, and so the memory: beyond it they
    are forgotten and asked for again.  Tokenizers that keep white space get
    whole texts instead.
    """

    def __init__(self, path: str, limit: int = 600_000):
        self.tokenizer = load_tokenizer(path)
        self.by_word = drops_spaces(self.tokenizer)
        self.letters = letters_only(self.tokenizer) if self.by_word else None
        self.limit = limit
        self.known = _Known()

    def _words(self, text: bytes) -> list[bytes]:
        # special tokens are looked for before case is folded
        if not self.letters or b"<|" in text:
            return text.split()
        return _ENDS.sub(r" \g<0>", text.lower().decode("utf-8", "replace")).encode().split()

    def _whole(self, words: list[str]) -> list[bytes]:
        """Ids of each word by the tokenizer itself, cut where the words start."""
        found = self.tokenizer.encode("\n".join(words), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        cuts = [0, *(4 * np.searchsorted(starts, np.cumsum([len(w) + 1 for w in words]))).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _quick(self, words: list[str]) -> list[bytes]:
        quick, ends = self.letters
        ids = np.array(quick.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        cuts = [0, *(4 * (np.flatnonzero(ends[ids]) + 1)).tolist()]
        ids = ids.tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])] if len(cuts) == len(words) + 1 else self._whole(words)

    def _learn(self, words: set[bytes]) -> None:
        plain, rest = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            simple = self.letters and text.isalpha() and text == text.lower() and is_normalized("NFC", text)
            (plain if simple else rest).append((word, text))
        for todo, encode in ((plain, self._quick), (rest, self._whole)):
            for at in range(0, len(todo), 2000):
                part = todo[at : at + 2000]
                self.known.update(zip([w for w, _ in part], encode([t for _, t in part])))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text, four bytes an id; no text gives no ids."""
        if not self.by_word:
            plain = [(t or b"").decode("utf-8", "replace") for t in texts]
            found = self.tokenizer.encode_batch(plain, add_special_tokens=False)
            return [np.array(x.ids, dtype="<u4").tobytes() for x in found]
        # few texts at a time, so that a new word is missed by few of them
        return [ids for at in range(0, len(texts), 50) for ids in self._encode(texts[at : at + 50])]

    def _encode(self, texts: list[bytes | None]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known.clear()
        rows, missing = [], []
        for text in texts:
            self.known.missed = missed = []
            rows.append(list(map(self.known.__getitem__, self._words(text or b""))))
            missing.append(missed)
        self._learn(set().union(*missing))
        for ids, missed in zip(rows, missing):
            at = -1
            for word in missed:  # in the order of the gaps
                at = ids.index(None, at + 1)
                ids[at] = self.known[word]
        return [b"".join(ids) for ids in rows]
