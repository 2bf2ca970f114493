"""Spark SQL expressions that detect, normalize, pseudonymize and format each type of PII entity.

The expressions reference these names: ``mention``, the matched text; ``value``, the canonical form shared by all
mentions of an entity; ``surrogate``, its replacement in canonical form; ``dice``, a keyed digest used as the random
seed; ``stretch``, how far to extend the usual format once its values are exhausted; and ``titled``, the final
letter implied by a name's gendered honorific, or null.
"""

from typing import NamedTuple

from funnelcast.functions.sql import quote, quote_all
from funnelcast.llm.names import (
    ALPHABETS,
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    HAN_GIVEN,
    HAN_SURNAMES,
    HAN_HONORIFICS,
    STOP_WORDS,
    HONORIFICS,
)
from funnelcast.llm.rewriting import interleave, let


class EntityType(NamedTuple):
    """A Java regex, with SQL to normalize ``mention`` to ``value``, generate a surrogate and format it for output."""

    pattern: str
    identify: str
    draw: str
    write: str


def _split_chars(text: str) -> str:
    return f"regexp_extract_all({text}, '.', 0)"


def _hash_randint(upper_bound: str, salt: str) -> str:
    return f"int(bigint(conv(substr(sha2(concat(dice, {salt}), 256), 1, 12), 16, 10)) % ({upper_bound}))"


def _randomize_chars(
    text: str, alphabets: tuple[tuple[str, str], ...] = ALPHABETS
) -> str:
    """Build SQL that randomizes each letter and digit within its class and script, appending ``stretch`` more."""
    cases = " ".join(
        f"WHEN _sign RLIKE {quote(pattern)} THEN {quote(letters)}"
        for pattern, letters in alphabets
    )
    random_char = let(
        f"substr(_letters, 1 + {_hash_randint('length(_letters)', '_at')}, 1)",
        _letters=f"CASE {cases} ELSE _sign END",
    )
    padded_text = let("concat(_text, repeat(right(_text, 1), stretch))", _text=text)
    return f"array_join(transform({_split_chars(padded_text)}, (_sign, _at) -> {random_char}), '')"


def _apply_mention_format(mention: str, char_pattern: str) -> str:
    """Build SQL that substitutes the surrogate's characters into the mention, preserving its separators."""
    return interleave(
        f"split({mention}, {quote(char_pattern)})", _split_chars("surrogate")
    )


_MATCH_CASE_SQL = f"""if(mention = upper(mention), upper(surrogate), array_join(zip_with(
    {_split_chars("mention")}, {_split_chars("surrogate")}, (_old, _new) -> if(_old != lower(_old), upper(_new), _new)
), ''))"""

_DIGITS_SQL = "regexp_replace(mention, '[^0-9]', '')"

_LUHN_DIGIT_SQL = f"""pmod(-aggregate(
    transform({_split_chars("reverse(_body)")}, (_digit, _at) -> int(_digit) * (2 - _at % 2)),
    0L, (_sum, _term) -> _sum + _term DIV 10 + _term % 10
), 10)"""

_IBAN_CHECK_SQL = f"""lpad(string(98 - aggregate(
    {_split_chars("concat(_body, left(value, 2), '00')")},
    0, (_rest, _sign) -> (_rest * if(_sign > '9', 100, 10) + int(conv(_sign, 36, 10))) % 97
)), 2, '0')"""

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_PHONE_PATTERNS = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
    r"0\d(?:[ .]\d{2}){4}",
    r"0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}",
)
# The country code or trunk prefix is left as is, so national and international formats resolve to the same entity.
_DIAL_PREFIX = quote(
    r"^(?:\+(?:\d{1,3}(?=[ .(-])|[17]|\d{2})|0(?!\d{2}[ .-]\d{3}[ .-]\d{4}$))?"
)
_NATIONAL_NUMBER_SQL = f"regexp_replace(mention, {_DIAL_PREFIX}, '')"
_TLD_PATTERN = quote(r"\.[^.]*$")
_GENDERED_SUFFIX_PATTERN = quote(f"(?<=...)(?:{'|'.join(GENDERED_SUFFIXES)})$")

ENTITY_TYPES = {
    "email": EntityType(
        r"(?<![._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        "lower(mention)",
        let(
            f"concat({_randomize_chars('_stem')}, regexp_extract(value, {_TLD_PATTERN}, 0))",
            _stem=f"regexp_replace(value, {_TLD_PATTERN}, '')",
        ),
        _MATCH_CASE_SQL,
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?![A-Z]{4})[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
        "lower(replace(mention, ' '))",
        let(
            f"concat(left(value, 2), {_IBAN_CHECK_SQL}, _body)",
            _body=_randomize_chars("substr(value, 5)"),
        ),
        f"upper({_apply_mention_format('mention', '[^ ]')})",
    ),
    "card": EntityType(
        # Skip checksum validation, since a mistyped card number is still sensitive. Exclude microsecond timestamps.
        r"(?!1[4-9]\d{11}000)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _DIGITS_SQL,
        let(
            f"concat(_body, {_LUHN_DIGIT_SQL})",
            _body=f"concat(left(value, 1), {_randomize_chars('substr(value, 3)')})",
        ),
        _apply_mention_format("mention", "[0-9]"),
    ),
    "ipv4": EntityType(
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        "mention",
        f"""array_join(transform(
            array(222, 255, 255, 254), (_sides, _at) -> 1 + {_hash_randint("_sides * (1 + stretch)", "_at")}
        ), '.')""",
        "surrogate",
    ),
    "ipv6": EntityType(
        f"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}"
        f"|(?i:2[0-9a-f]{{3}}|f[c-f][0-9][0-9a-f]):(?::{_HEXTET}){{1,6}}",
        "lower(mention)",
        _randomize_chars("value", (("[^:]", "0123456789abcdef"),)),
        "if(mention = lower(mention), surrogate, upper(surrogate))",
    ),
    "national_id": EntityType(
        r"\d{3}-\d{2}-\d{4}",
        _DIGITS_SQL,
        _randomize_chars("value"),
        _apply_mention_format("mention", "[0-9]"),
    ),
    "phone": EntityType(
        "|".join(_PHONE_PATTERNS),
        f"regexp_replace({_NATIONAL_NUMBER_SQL}, '[^0-9]', '')",
        f"concat(2 + {_hash_randint('8', '-1')}, {_randomize_chars('substr(value, 2)')})",
        f"concat(regexp_extract(mention, {_DIAL_PREFIX}, 0), {_apply_mention_format(_NATIONAL_NUMBER_SQL, '[0-9]')})",
    ),
}

_TITLE_CASE_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_UPPERCASE_WORD = r"\p{Lu}['’]?\p{Lu}++"
# Hebrew and Arabic letters.
_CASELESS_WORD = "[א-תء-ي]{2,}+"

# One word of a person's name. Given names and surnames are separate entities, so either can appear on its own.
NAME_ENTITY_TYPE = EntityType(
    f"{_TITLE_CASE_WORD}|{_UPPERCASE_WORD}|{_CASELESS_WORD}",
    "lower(mention)",
    let(
        f"concat({_randomize_chars('left(value, length(value) - length(_ending))')}, _ending)",
        _ending=f"coalesce(regexp_substr(value, {_GENDERED_SUFFIX_PATTERN}), if(value RLIKE '..[a-z]$', titled, NULL), '')",
    ),
    _MATCH_CASE_SQL,
)

_OPENS = r"(?<![\p{L}\p{N}])"
_CLOSES = r"(?![\p{L}\p{N}])"
# Chinese has no spaces, so Han characters may be directly adjacent to a name.
_HAN = "一-鿿"
_NON_HAN_ALNUM = rf"[\p{{L}}\p{{N}}&&[^{_HAN}]]"
_IDENTIFIER_PATTERN = (
    r"(?<!\d\.)(?:"
    + "|".join(entity_type.pattern for entity_type in ENTITY_TYPES.values())
    + r")(?!(?<=\d)\.\d)"
)
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_GIVEN_NAME_PATTERN = "|".join(
    dict.fromkeys([*_ALL_GIVEN_NAMES, *map(str.upper, _ALL_GIVEN_NAMES)])
)
_NAME_SEPARATOR = f" (?!(?i:{'|'.join(STOP_WORDS)}){_CLOSES})"
_TWO_WORDS = "|".join(
    f"{word}{_NAME_SEPARATOR}{word}{_CLOSES}"
    for word in (_TITLE_CASE_WORD, _UPPERCASE_WORD, _CASELESS_WORD)
)
_PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}\p{{Lo}}]){_OPENS}(?:(?:(?:{'|'.join(HONORIFICS)})\.? ){{1,3}}+|(?=(?:{_GIVEN_NAME_PATTERN}) )(?={_TWO_WORDS}))"
    rf"({_TITLE_CASE_WORD}(?:{_NAME_SEPARATOR}{_TITLE_CASE_WORD}){{0,2}}|{_TWO_WORDS}|{NAME_ENTITY_TYPE.pattern}){_CLOSES}"
)
_HAN_PERSON_PATTERN = f"[{HAN_SURNAMES}](?:[{HAN_GIVEN}]{{1,2}}|[{_HAN}]{{1,2}}(?={'|'.join(HAN_HONORIFICS)}))"
_TITLED_NAME_PATTERN = rf"(?=\p{{Lu}}){_OPENS}({'|'.join(filter(HONORIFICS.get, HONORIFICS))})\.? ({_TITLE_CASE_WORD}){_CLOSES}"
# Matches a candidate name, or a lowercase word that is not part of an address or path.
_WORD_PATTERN = rf"{_OPENS}(?:(?:{NAME_ENTITY_TYPE.pattern}){_CLOSES}|(?<!\S)\p{{Ll}}++(?=[,.;:!?]?(?!\S)))"


def extract_names(text: str) -> str:
    """Build SQL that extracts the distinct words of names detected by an honorific or a known given name."""
    words = f"flatten(transform(regexp_extract_all({text}, {quote(_PERSON_PATTERN)}, 1), _person -> split(_person, ' ')))"
    return f"array_union({words}, regexp_extract_all({text}, {quote(_HAN_PERSON_PATTERN)}, 0))"


def extract_titled_names(text: str) -> str:
    """Build SQL that extracts a struct of ``word`` and ``titled`` for each word following a gendered honorific."""
    honorifics, words = (
        f"regexp_extract_all({text}, {quote(_TITLED_NAME_PATTERN)}, {group})"
        for group in (1, 2)
    )
    suffix_map = f"map({', '.join(map(quote_all, HONORIFICS.items()))})"
    return f"zip_with({words}, {honorifics}, (_word, _title) -> struct(_word AS word, {suffix_map}[_title] AS titled))"


def extract_words(text: str) -> str:
    """Build SQL that extracts distinct candidate names and lowercase words.

    These are used to find names that appear without a context cue, and names that are also common words.
    """
    return f"array_distinct(regexp_extract_all({text}, {quote(_WORD_PATTERN)}, 0))"


def mention_pattern(names: str) -> str:
    """Build SQL for a regex matching all identifiers and every occurrence of ``names``, preferring longer names."""
    name_parts = (
        quote(f"|(?<!{_NON_HAN_ALNUM})(?:"),
        f"array_join(sort_array({names}, false), '|')",
        quote(f")(?!{_NON_HAN_ALNUM})"),
    )
    return f"concat({quote(f'{_OPENS}(?:{_IDENTIFIER_PATTERN}){_CLOSES}')}, if(size({names}) > 0, {' || '.join(name_parts)}, ''))"


def extract_mentions(text: str, names: str) -> str:
    """Build SQL that extracts matches of ``mention_pattern``. A cheap prefilter skips the search for most texts."""
    return f"""if(
        size({names}) > 0 OR {text} RLIKE '[0-9@]|:[0-9A-Fa-f:]',
        regexp_extract_all({text}, {mention_pattern(names)}, 0),
        array()
    )"""


def classify_mention() -> str:
    """Build SQL that returns the entity type name of ``mention``."""
    cases = (
        f"WHEN mention RLIKE {quote(f'^(?:{entity_type.pattern})$')} THEN '{name}'"
        for name, entity_type in ENTITY_TYPES.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'name' END"


def case_by_entity_type(step: str) -> str:
    """Build a CASE expression that selects the SQL for ``step``, such as ``draw``, by the row's ``kind``."""
    cases = (
        f"WHEN '{name}' THEN {getattr(entity_type, step)}"
        for name, entity_type in ENTITY_TYPES.items()
    )
    return f"CASE kind {' '.join(cases)} ELSE {getattr(NAME_ENTITY_TYPE, step)} END"
