"""The writing script of a text, from the Unicode script of its letters."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_SCRIPT = "NONE"
# Long names of the Unicode scripts that letters belong to, in the order that settles ties.
SCRIPTS = """
ADLAM AHOM ANATOLIAN_HIEROGLYPHS ARABIC ARMENIAN AVESTAN BALINESE BAMUM BASSA_VAH BATAK BENGALI BHAIKSUKI BOPOMOFO
BRAHMI BRAILLE BUGINESE BUHID CANADIAN_ABORIGINAL CARIAN CAUCASIAN_ALBANIAN CHAKMA CHAM CHEROKEE CHORASMIAN COPTIC
CUNEIFORM CYPRIOT CYPRO_MINOAN CYRILLIC DESERET DEVANAGARI DIVES_AKURU DOGRA DUPLOYAN EGYPTIAN_HIEROGLYPHS ELBASAN
ELYMAIC ETHIOPIC GARAY GEORGIAN GLAGOLITIC GOTHIC GRANTHA GREEK GUJARATI GUNJALA_GONDI GURMUKHI GURUNG_KHEMA HAN
HANGUL HANIFI_ROHINGYA HANUNOO HATRAN HEBREW HIRAGANA IMPERIAL_ARAMAIC INSCRIPTIONAL_PAHLAVI INSCRIPTIONAL_PARTHIAN
JAVANESE KAITHI KANNADA KATAKANA KAWI KAYAH_LI KHAROSHTHI KHITAN_SMALL_SCRIPT KHMER KHOJKI KHUDAWADI KIRAT_RAI LAO
LATIN LEPCHA LIMBU LINEAR_A LINEAR_B LISU LYCIAN LYDIAN MAHAJANI MAKASAR MALAYALAM MANDAIC MANICHAEAN MARCHEN
MASARAM_GONDI MEDEFAIDRIN MEETEI_MAYEK MENDE_KIKAKUI MEROITIC_CURSIVE MEROITIC_HIEROGLYPHS MIAO MODI MONGOLIAN MRO
MULTANI MYANMAR NABATAEAN NAG_MUNDARI NANDINAGARI NEWA NEW_TAI_LUE NKO NUSHU NYIAKENG_PUACHUE_HMONG OGHAM
OLD_HUNGARIAN OLD_ITALIC OLD_NORTH_ARABIAN OLD_PERMIC OLD_PERSIAN OLD_SOGDIAN OLD_SOUTH_ARABIAN OLD_TURKIC OLD_UYGHUR
OL_CHIKI OL_ONAL ORIYA OSAGE OSMANYA PAHAWH_HMONG PALMYRENE PAU_CIN_HAU PHAGS_PA PHOENICIAN PSALTER_PAHLAVI REJANG
RUNIC SAMARITAN SAURASHTRA SHARADA SHAVIAN SIDDHAM SIGNWRITING SINHALA SOGDIAN SORA_SOMPENG SOYOMBO SUNDANESE SUNUWAR
SYLOTI_NAGRI SYRIAC TAGALOG TAGBANWA TAI_LE TAI_THAM TAI_VIET TAKRI TAMIL TANGSA TANGUT TELUGU THAANA THAI TIBETAN
TIFINAGH TIRHUTA TODHRI TOTO TULU_TIGALARI UGARITIC VAI VITHKUQI WANCHO WARANG_CITI YEZIDI YI ZANABAZAR_SQUARE
""".split()
CHARS_AT_ONCE = 1 << 22


@cache
def script_of_letters() -> np.ndarray:
    """For each code point the place of its script in ``SCRIPTS``, or their number if it is no letter of one."""
    letters = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)).startswith("L")]
    text, codes = "".join(map(chr, letters)), np.array(letters)
    table = np.full(sys.maxunicode + 1, len(SCRIPTS), np.uint8)
    for place, name in enumerate(SCRIPTS):
        for run in regex.finditer(rf"\p{{Script={name}}}+", text):
            table[codes[run.start():run.end()]] = place
    return table


def scripts_of(texts: list[str]) -> list[str]:
    """The script that most letters of each text belong to, the first by name on a tie, else ``NO_SCRIPT``."""
    found = script_of_letters()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    counts = np.bincount(owner * (len(SCRIPTS) + 1) + found, minlength=len(texts) * (len(SCRIPTS) + 1)).reshape(len(texts), -1)[:, :-1]
    return [SCRIPTS[best] if most else NO_SCRIPT for best, most in zip(counts.argmax(1), counts.max(1))] if texts else []


@F.pandas_udf(T.StringType())
def _main_script(texts: pd.Series) -> pd.Series:
    texts = texts.fillna("")
    part = texts.str.len().cumsum() // CHARS_AT_ONCE
    return pd.concat([pd.Series(scripts_of(group.tolist()), group.index) for _, group in texts.groupby(part)]) if len(texts) else texts


def main_script(text: Column) -> Column:
    """The long upper-case name of the script of most letters of ``text``; ``NONE`` without letters or text.

    ASCII texts are decided in the plan; only the others go through Arrow.
    """
    plain = F.coalesce(text.rlike(r"^[\x00-\x7F]*\z"), F.lit(True))
    known = F.when(text.rlike("[A-Za-z]"), "LATIN").otherwise(NO_SCRIPT)
    return F.when(plain, known).otherwise(_main_script(F.when(~plain, text)))
