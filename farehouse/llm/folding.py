"""Text normalisation that maps obfuscated spellings, such as "ＩD10T", to a canonical form."""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np

from farehouse.llm.arrays import code_points, map_characters

# Cyrillic, Greek and other homoglyphs of Latin letters that Unicode normalisation doesn't cover.
# Lowercase L maps to i: it looks the same as uppercase I, and leetspeak uses 1 for both.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвЬьΒβ",
    "c": "Ссϲ",
    "d": "ԁđ",
    "e": "ЕеΕεє",
    "g": "ɡ",
    "h": "НнһΗη",
    "i": "ІіΙιıLlŁł",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜμ",
    "n": "Ννп",
    "o": "ОоΟοØø",
    "p": "РрΡρ",
    "r": "г",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "ս",
    "v": "ѵ",
    "w": "ωԝ",
    "x": "ХхΧχ",
    "y": "УуΥυ",
    "z": "Ζζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("01345789@$", "oieastbgas")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$][0-9@$]*")

_INVISIBLE = 0


def normalise_texts(texts: Sequence[str]) -> list[str]:
    """Normalise each text to lowercase words, with a single space before and after each word.

    Homoglyphs are mapped to Latin letters and invisible characters are removed. Digits, ``@`` and
    ``$`` are decoded as leetspeak when adjacent to a letter; standalone numbers are unchanged.
    Accents are preserved because in many languages they distinguish a harmless word from an insult.
    """
    if not texts:
        return []
    texts = [unicodedata.normalize("NFKC", text) for text in texts]
    codes = map_characters(
        code_points("".join(f" {text}  " for text in texts)), _normalise_character
    )
    codes[np.cumsum([len(text) + 3 for text in texts]) - 1] = ord("\n")
    codes = codes[codes != _INVISIBLE]
    is_space = codes == ord(" ")
    joined = codes[~(is_space & np.roll(is_space, 1))].tobytes().decode("utf-32-le")
    return _LEETSPEAK_PATTERN.sub(_decode_leetspeak, joined).split("\n")[:-1]


def _normalise_character(character: str) -> int:
    if unicodedata.category(character) in ("Cf", "Me", "Mn"):
        return _INVISIBLE
    base = _HOMOGLYPH_TO_LATIN.get(character) or character.lower()[0]
    return ord(base if unicodedata.category(base)[0] in "LMN" or base in "@$" else " ")


def _decode_leetspeak(run: re.Match) -> str:
    prev_char = run.string[run.start() - 1]
    next_char = run.string[run.end()]
    if prev_char == next_char == " ":
        return run[0]
    is_symbol_suffix = next_char == " " and len(run[0]) > 2 and not run[0].strip("@$")
    return "" if is_symbol_suffix else run[0].translate(_LEETSPEAK_TABLE)
