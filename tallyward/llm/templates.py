"""Normalise a text to a template: lowercase tokens, with typed placeholders for numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
    zip_with,
)

NUMBER, NAME, UNIT = 0, 1, 2

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, money and proportion. Unit names also match with a plural "s".
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee degree
""".split()
UNIT_SYMBOLS = "mm cm m km inch inches ft foot feet mg g kg oz lb lbs ml l min h hr hrs mph $ € £ ¥ ₹ % percent °".split()
# Words that are capitalised only because they start a sentence, and must not be classified as names.
SENTENCE_OPENERS = """
    after all an and answer are as at before but by calculate can compute did do does during each every find for from
    given he her his how if in is it its let of on question she since so solve suppose that the their then there these
    they this to we what when where which while who why with you
""".split()
# Any other word is inferred to be a unit when it follows a number or one of these quantifiers.
QUANTIFIERS = "many much per".split()
# Linking, comparison and arithmetic words. Like SENTENCE_OPENERS, these are never inferred to be units.
CONNECTIVES = """
    or nor than more less fewer older younger plus minus times divided multiplied squared cubed equals over into
    was were has have had will would many much per
""".split()

# Matches a run of letters, a number with its separators, or a single sign. Each CJK character is its own token.
# Letters are specified as Unicode block ranges, which match twice as fast as character properties.
_WORD_PATTERN = r"[a-zA-ZÀ-῿]+|[0-9]+(?:[.,][0-9]+){0,8}|[$£¥%°₠-⃏぀-힣]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{Ll}"
_UNITS = [*UNIT_NAMES, *[name + "s" for name in UNIT_NAMES], *UNIT_SYMBOLS]


def is_slot(symbol: Column) -> Column:
    return symbol.between(NUMBER, UNIT)


def _hash_symbol(value: Column) -> Column:
    return xxhash64(value).bitwiseOR(4)


def symbol_of(word: Column, value: Column) -> Column:
    """Map ``word`` (lowercased as ``value``) to a placeholder or a non-placeholder hash, ignoring context."""
    return (
        when(
            value.isin(NUMBER_WORDS + _UNITS),
            when(value.isin(_UNITS), UNIT).otherwise(NUMBER),
        )
        .when(value < "a", NUMBER)
        .when(
            (word != value)
            & ~value.isin(SENTENCE_OPENERS)
            & word.rlike(_CAPITALISED_PATTERN),
            NAME,
        )
        .otherwise(_hash_symbol(value))
    )


def with_symbols(texts: DataFrame, *keys: str) -> DataFrame:
    """Tokenize ``text``, dropping punctuation, and return ``keys``, the lowercase ``values`` and their ``symbols``."""
    tokenized = texts.select(
        *keys,
        regexp_extract_all(coalesce("text", lit("")), lit(_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    lowercased = tokenized.withColumn("values", transform("words", lower))
    return lowercased.select(
        *keys, "values", zip_with("words", "values", symbol_of).alias("symbols")
    )


def build_template(preceding_symbol: Column | None = None) -> Column:
    """Return ``symbols`` with extra units inferred from context. ``preceding_symbol`` is the symbol before the text."""
    quantity_symbols = [
        lit(NUMBER).cast("long"),
        *[_hash_symbol(lit(word)) for word in QUANTIFIERS],
    ]

    def infer_unit(symbol: Column, index: Column) -> Column:
        previous = coalesce(get("symbols", index - 1), lit(preceding_symbol), lit(NAME))
        is_unit_candidate = ~is_slot(symbol) & ~get("values", index).isin(
            SENTENCE_OPENERS + CONNECTIVES
        )
        return when(
            previous.isin(quantity_symbols) & is_unit_candidate, UNIT
        ).otherwise(symbol)

    return transform("symbols", infer_unit)
