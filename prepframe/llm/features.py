"""Surface features of texts, computed from their bytes."""

from __future__ import annotations

import numpy as np

#: Groups of byte values whose share of a text is a feature.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:?'\"-",
    "exclamation": b"!", "symbols": b"#$%&*+=@^_~`\\", "tables": b"|<>{}[]()/", "blanks": b" \t", "lines": b"\n\r", "accents": bytes(range(128, 256)),
}
NAMES = [*CLASSES, "length", "words", "word_length", "distinct_words", "line_length", "distinct_lines", "entropy", "capitalised", "longest_word"]
_MEMBERS = np.array([[value in members for members in CLASSES.values()] for value in range(256)], dtype=float)


def surface_features(text: bytes) -> np.ndarray:
    """The features ``NAMES`` of a whole text; an empty text has zeros."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    total = max(1, len(text))
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, shares = max(1, len(words)), counts[counts > 0] / total
    return np.concatenate([counts @ _MEMBERS / total, [
        np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n,
        np.log1p(len(text) / max(1, len(lines))), len(set(lines)) / max(1, len(lines)), -float(shares @ np.log2(shares)),
        sum(w[:1].isupper() for w in words) / n, np.log1p(max(map(len, words), default=0))]])
