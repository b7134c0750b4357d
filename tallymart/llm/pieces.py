"""Pre-tokenization: split text into the pieces that byte-pair encoding merges independently.

tiktoken recognizes the letters and digits of Unicode 16. The `regex` module also recognizes newer ones, so it would
split text containing them differently, causing a token id mismatch between training and inference.
"""

import re

import regex

# The code points that have become letters or digits since Unicode 16, in hexadecimal.
NEWER_UNICODE_LETTERS = """0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split()
NEWER_UNICODE_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6".split()
# A noncharacter, which Unicode guarantees will never be assigned.
UNASSIGNED = "\uffff"

_ASCII = bytes(range(128))
_NEWER_UNICODE_RANGES = [
    "-".join(chr(int(code, 16)) for code in span.split("-"))
    for span in NEWER_UNICODE_LETTERS + NEWER_UNICODE_DIGITS
]
_NEWER_UNICODE_PATTERN = re.compile(f"[{''.join(_NEWER_UNICODE_RANGES)}]")


def split_pieces(data: bytes, pattern: regex.Pattern) -> list[str]:
    """Return the pattern's matches in UTF-8 text, treating letters and digits newer than Unicode 16 as unassigned."""
    text = data.decode(errors="replace")
    if not _NEWER_UNICODE_PATTERN.search(
        data.translate(None, _ASCII).decode(errors="replace")
    ):
        return pattern.findall(text, concurrent=False)
    return [
        text[match.start() : match.end()]
        for match in pattern.finditer(_NEWER_UNICODE_PATTERN.sub(UNASSIGNED, text))
    ]
