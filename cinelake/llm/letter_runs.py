"""Tokens of single words, straight from a tokenizer's merge table."""

from __future__ import annotations

import string

#: Marks that always start a new token after letters; an apostrophe may join what follows it.
MARKS = string.punctuation.replace("'", "")

def _visible() -> dict[int, str]:
    """How byte-level tokenizers write bytes: printable ones as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(hidden)}


#: The character that stands for each byte.
VISIBLE = _visible()


class LetterRuns:
    """Tokenizes runs of letters. Byte-level tokenizers never join letters with anything but
    a space before them, so normalizing and splitting can be left out."""

    def __init__(self, tokenizer):
        self.model, self.normalizer = tokenizer.model, tokenizer.normalizer

    def tokens(self, word: str, before: str = "") -> list | None:
        """The tokens of a run of letters, after ``before`` (a space or nothing); None if it is no such run."""
        if not word.isalpha():
            return None
        if self.normalizer is not None:
            word = word.lower() if word.isascii() else self.normalizer.normalize_str(word)
            if not word.isalpha():
                return None
        return self.model.tokenize((before + word).encode().decode("latin-1").translate(VISIBLE))
