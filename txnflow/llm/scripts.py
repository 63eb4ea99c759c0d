"""Code point conversion and Unicode script detection for batches of texts."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from txnflow.llm.arrays import lengths_to_offsets, offsets_to_parent_indices

# Unicode blocks of the widely used scripts, as inclusive (first, last) code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x870, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3005), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# "None" covers non-letters, and "Other" covers letters outside SCRIPT_RANGES.
SCRIPTS = ("None", "Other", *SCRIPT_RANGES)
NO_LETTER, OTHER_LETTER = 0, 1

# Higher planes contain no cased letters, and no marks other than variation selectors.
_ALPHABETIC_PLANES_END = 0x20000


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat code points and offsets, with a space after each text. Nulls count as empty."""
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)


def detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return the script with the most letters in each text, breaking ties by SCRIPTS order."""
    code_points, offsets = to_code_points(texts)
    bin_indices = offsets_to_parent_indices(offsets) * len(
        SCRIPTS
    ) + script_table().take(code_points)
    letter_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(SCRIPTS)
    ).reshape(len(texts), -1)
    letter_counts[:, NO_LETTER] = 0
    return pa.array(SCRIPTS).take(letter_counts.argmax(axis=1))


@cache
def script_table() -> np.ndarray:
    """Return a lookup table from code point to index in SCRIPTS."""
    table = np.full(sys.maxunicode + 1, OTHER_LETTER, np.uint8)
    for script, blocks in SCRIPT_RANGES.items():
        for first, last in blocks:
            table[first : last + 1] = SCRIPTS.index(script)
    characters = np.arange(len(table), dtype=np.uint32).view("U1")
    table[~np.strings.isalpha(characters)] = NO_LETTER
    return table


@cache
def folding_table() -> np.ndarray:
    """Return a lookup table that lowercases letters and combining marks and maps the rest to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32) * (
        script_table() != NO_LETTER
    )
    for character in map(chr, range(_ALPHABETIC_PLANES_END)):
        if unicodedata.category(character) in ("Lu", "Lt", "Mn", "Mc"):
            table[ord(character)] = ord(character.lower()[0])
    return table
