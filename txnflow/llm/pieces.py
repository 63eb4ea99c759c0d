"""Normalize and pre-tokenize text into the pieces within which BPE merges are applied."""

import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Default split pattern for byte-level tokenizers, unless `tokenizer.json` overrides it.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
# Byte-to-character table: printable bytes map to themselves, the rest to U+0100 and up.
BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_NON_LATIN_PATTERN = re.compile(r"[^\x00-ɏ]")


class PreTokenizer:
    """The rules of one `tokenizer.json`.

    Unicode's versions disagree on newer characters, so only the `tokenizers` package can say what
    it makes of those. Latin text, on which all versions agree, is split here, several times faster.
    """

    def __init__(self, description: dict, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._steps = [
            _build_normalizer(step)
            for step in get_tokenizer_steps(description, "normalizer")
        ]
        self._pattern = _build_split_pattern(
            get_tokenizer_steps(description, "pre_tokenizer")
        )
        self._is_understood = self._pattern is not None and None not in self._steps

    def pieces(self, text: str) -> list[str]:
        """Split text that has no special tokens into pieces, encoded with BYTE_CHARACTERS."""
        if not self._is_understood or _NON_LATIN_PATTERN.search(text):
            if self._normalizer is not None:
                text = self._normalizer.normalize_str(text)
            return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]
        for step in self._steps:
            text = step(text)
        return list(map(_to_byte_level, self._pattern.findall(text)))


def get_tokenizer_steps(description: dict, section_name: str) -> list[dict]:
    """Return the steps of the normalizer or pre-tokenizer section, which may be a sequence or null."""
    section = description[section_name]
    return (
        section.get(f"{section_name.replace('_', '')}s", [section]) if section else []
    )


def _build_normalizer(step: dict) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(re.compile(r"[ \t-\r\x85\xa0]+").sub, " ")
    return None


def _build_split_pattern(steps: list[dict]) -> regex.Pattern | None:
    match steps:
        case [{"type": "ByteLevel"} as step] if step.get("use_regex", True):
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ]:
            return regex.compile(pattern) if not regex.compile(pattern).groups else None
    return None


def _to_byte_level(piece: str) -> str:
    if piece.isascii() and piece.isalpha():
        return piece
    return piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
