r"""Pre-tokenize a batch of texts into the words that a byte-level BPE encodes separately.

Word boundaries are computed on arrays of character classes and match the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.ragged import Ragged, ranges, mark_run_starts
from starloom.llm.words import SPACE

_LETTER, _NUMBER, _SIGN, _WHITE = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def find_word_offsets(texts: Ragged, special_pattern: re.Pattern | None) -> np.ndarray:
    """Return the UTF-8 byte offset of each word in ``texts``, plus the end of the last word.

    Each match of ``special_pattern`` is one word, and the text on each side is split independently.
    """
    data = texts.values
    special_spans = _find_match_spans(texts, special_pattern)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[special_spans.ravel()] = True
    classes = _classify_bytes(data)
    is_start = np.append(mark_run_starts(classes), True) | is_boundary

    # A space directly before a word becomes its prefix; other whitespace there is a separate word.
    is_whitespace = classes == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace[data[last_whitespace] == SPACE] + 1] = False
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True

    is_start[
        ranges(special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1)
    ] = False
    return np.flatnonzero(is_start)


def _find_match_spans(texts: Ragged, pattern: re.Pattern | None) -> np.ndarray:
    content = texts.values.data
    offsets = texts.offsets.tolist() if pattern and pattern.search(content) else []
    spans = [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(content, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_table = bytes(map(_class_of, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    code_classes = np.array(
        [_class_of(code) for code in unique_codes.tolist()], np.uint8
    )
    classes[non_ascii] = np.repeat(
        code_classes[inverse], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return classes


@cache
def _class_of(code_point: int) -> int:
    """Classify a code point with `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _WHITE
