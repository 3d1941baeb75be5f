"""Pre-tokenize texts for a byte-level tokenizer. Merges never cross piece boundaries."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tripleframe.llm.words import offsets, to_utf8_bytes

# The byte-level split pattern, parameterised by the letter (L) and number (N) character classes.
_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"

# Letters and numbers added after Unicode 16. The tokenizers library does not recognise them yet
# and splits them like punctuation.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CHARS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
)


def split_pieces(
    texts: pa.Array, added_tokens: Iterable[str]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pieces of all texts and each text's offsets. Added tokens are never split."""
    default_pattern = regex.compile(_PIECE_PATTERN.format(L=r"\p{L}", N=r"\p{N}"))
    unicode_16_classes = {
        name: rf"[\p{{{name}}}--[{_POST_UNICODE_16_CHARS}]]" for name in "LN"
    }
    unicode_16_pattern = regex.compile(
        _PIECE_PATTERN.format(**unicode_16_classes), regex.VERSION1
    )
    added_token_pattern = "|".join(
        map(regex.escape, sorted(added_tokens, key=len, reverse=True))
    )
    split_on_added_tokens = regex.compile(f"({added_token_pattern or '(?!)'})").split

    pieces_by_text = []
    new_char_mask = pc.match_substring_regex(
        texts, f"[{_POST_UNICODE_16_CHARS}]"
    ).to_pylist()
    for text, has_new_chars in zip(to_utf8_bytes(texts), new_char_mask):
        pattern, pieces = unicode_16_pattern if has_new_chars else default_pattern, []
        for i, part in enumerate(split_on_added_tokens(text.decode(errors="replace"))):
            pieces += [part] if i % 2 else pattern.findall(part, concurrent=False)
        pieces_by_text.append(pa.array(pieces, pa.string()))
    all_pieces = pa.chunked_array(pieces_by_text, pa.string()).combine_chunks()
    return all_pieces.dictionary_encode(), offsets(
        [len(pieces) for pieces in pieces_by_text]
    )
