r"""Pre-tokenization for byte-level BPE: split texts into words, which merges never cross.

Splitting is vectorized over a batch of texts using character classes, and follows the GPT-2 pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the word boundaries in a buffer of concatenated UTF-8 texts."""
    char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    classes = _classify_chars(code_points)
    is_text_boundary = np.zeros(len(char_offsets), bool)
    is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True

    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space (U+0020).
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    is_word_boundary[last_spaces] = True
    is_word_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_boundary[:-1])
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            match_starts = match_starts[~is_text_boundary[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        is_word_boundary[match_starts + 1] = False
        is_word_boundary[match_starts + len(contraction)] = True
    return char_offsets[is_word_boundary]


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    chars = pa.array(map(chr, distinct_code_points), pa.string())
    class_masks = {
        _LETTER: pc.utf8_is_alpha(chars),
        _NUMBER: pc.utf8_is_numeric(chars),
        _SPACE: pc.match_substring_regex(chars, _WHITE_SPACE),
    }
    lookup_table = np.full(len(counts), _OTHER, np.uint8)
    for char_class, mask in class_masks.items():
        lookup_table[distinct_code_points[mask.to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    return lookup_table[code_points]
