"""Spark SQL patterns for candidate secrets, and the features the forest classifier uses to reject false positives."""

from funnelcast.functions.sql import quote

# Common English and programming words. They are rare in generated secrets but frequent in identifiers and placeholders.
DICTIONARY = """
    abstract access account action adapter admin api app application array auth base bean buffer build builder cache
    change check class client cloud code common component config configuration connection content context control
    controller core create custom data database default delete demo description development docs document dummy
    element enter env environ environment error event example exception factory fake field file filter format
    function get global group handler header here http image index information input insert instance interface
    international item java key language library list local login main management manager message method model
    module name network node null number object option output package page password path placeholder private process
    project property provider public query read redacted reference replace repository request required resource
    response result sample secret security server service session set settings source src state static status
    string system table test text the thread time todo token type undefined update url user util value variable
    version view with write your
""".split()

# Context keywords that indicate the type of a neighbouring string.
PASSWORD_WORDS = "password passwd passphrase pass pwd".split()
CREDENTIAL_WORDS = [
    *PASSWORD_WORDS,
    *"secret token credential bearer apikey accesskey secretkey key auth".split(),
]
# Suffixes of config keys that hold metadata about a credential, such as "token_url".
METADATA_WORDS = "file path dir url uri endpoint name type method scheme policy header field label hint expiry".split()
DIGEST_WORDS = "sha md5 hash checksum digest commit revision uuid guid etag integrity base64, fingerprint _id".split()
PLACEHOLDER_WORDS = (
    "example sample dummy fake placeholder your changeme redacted xxxx".split()
)

# Path substrings that make a live credential less or more likely, respectively.
LOW_RISK_PATHS = "test spec fixture mock example sample docs/ .lock".split()
SENSITIVE_PATHS = ".env config settings secret credential deploy prod".split()

# Documented prefixes of access keys, tokens and private keys for common services and formats.
ISSUER_PREFIXES = """
    AKIA ASIA ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ rk_live_ sk- AIza eyJ -----BEGIN
""".split()


def _name_part_pattern(words: list[str]) -> str:
    """Build a regex for any of ``words`` in an identifier. Short words must be whole segments: no "key" in "monkey"."""
    long, short = (
        "|".join(word for word in words if (len(word) > 4) == is_long)
        for is_long in (True, False)
    )
    camel_boundary = "(?<=[a-z])(?=[A-Z])"
    return f"(?:(?i:{long})|(?:(?<![A-Za-z])|{camel_boundary})(?i:{short}))[sS]?(?:(?![A-Za-z])|{camel_boundary})"


_PEM_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
_CREDENTIAL = _name_part_pattern(CREDENTIAL_WORDS)
_PASSWORD = _name_part_pattern(PASSWORD_WORDS)
_NAME_AFFIX = r"[\w.-]{0,24}"
_CREDENTIAL_NAME = _CREDENTIAL + _NAME_AFFIX
_ASSIGNMENT = r"[ \t]*+(?:=>|:=|[=:])[ \t]*+"
_CLI_OPTION = rf"--(?<!\S--){_NAME_AFFIX}{_CREDENTIAL}[ \t]++(?![-=:])"
# Private keys and bearer tokens are matched separately.
_NOT_PEM_OR_BEARER = "(?!-----|Bearer )"
_UNQUOTED_VALUE = r"""[^\s"',;]{6,}+"""
_QUOTED_VALUE = "|".join(
    rf"{delim}{_NOT_PEM_OR_BEARER}(?:[^{delim}\\\r\n]|\\.){{6,}}+(?={delim})"
    for delim in "\"'"
)
_VALUE = rf"""(?:{_QUOTED_VALUE}|["']?+{_NOT_PEM_OR_BEARER}{_UNQUOTED_VALUE})"""
_CANDIDATE_ALTERNATIVES = (
    rf"-----BEGIN {_PEM_KEY_LABEL}(?:\s++[A-Za-z0-9+/=]{{16,}}+)*+(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END {_PEM_KEY_LABEL})?",
    r":(?<=://[^\s:/@]{1,64}:)[^\s@/]{4,}+(?=@)",
    # Exclude the key name from the match, because a long name is itself a candidate. Cheap lookarounds run first.
    rf"""(?=[ \t=:])(?<![ \t])(?=[ \t]*+[=:])(?<={_CREDENTIAL_NAME}["']?){_ASSIGNMENT}{_VALUE}""",
    rf">(?<=<{_NAME_AFFIX}{_CREDENTIAL_NAME}>){_NOT_PEM_OR_BEARER}[^<\r\n]{{6,}}+(?=</)",
    _CLI_OPTION + _VALUE,
    r"(?<![A-Za-z0-9])[A-Za-z0-9][\w+/-]{19,}+(?:\.[\w-]{10,}+)*+"
    rf"""(?:={{1,2}}+(?:(?!\S)|(?<!{_CREDENTIAL_NAME}=)(?!["']?[A-Za-z0-9])))?""",
)
# Matches a private key, a password in a URL, the value of a config key, XML element or CLI option with a
# credential-like name, or any long unbroken string.
CANDIDATE_PATTERN = quote("|".join(_CANDIDATE_ALTERNATIVES))
# Matches the part of a candidate that precedes its value.
VALUE_PREFIX_PATTERN = quote(rf"""^(?:(?:{_ASSIGNMENT}|{_CLI_OPTION})["']?|>)?""")
# Matches candidates nested in a quoted value: its first word, or any regular candidate.
INNER_CANDIDATE_PATTERN = quote(
    "|".join((f"^{_UNQUOTED_VALUE}", *_CANDIDATE_ALTERNATIVES))
)
CONTEXT_CHARS = 48


def feature_array(value: str, before: str, after: str, path: str) -> str:
    """Build SQL for a candidate's feature vector from its ``value``, the surrounding text and the document path."""

    def match_ratio(pattern: str) -> str:
        return f"regexp_count({value}, {quote(pattern)}) / greatest(length({value}), 1)"

    def matches(text: str, pattern: str) -> str:
        return f"int(coalesce({text} RLIKE {quote(pattern)}, false))"

    dictionary_pattern = quote(
        _regex_alternation(sorted(DICTIONARY, key=len, reverse=True))
    )
    features = [
        f"length({value})",
        f"size(array_distinct(split({value}, ''))) / least(greatest(length({value}), 1), 40)",
        # Character classes and the transitions between them.
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("[aeiouAEIOU]"),
        match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        match_ratio("[a-z](?=[A-Z])"),
        match_ratio("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        match_ratio(r"(.)(?=\1)"),
        matches(value, "^[0-9A-Fa-f-]+$"),
        matches(value, r"^[$<{%]|[(\[]"),
        matches(value, f"^(?:{_regex_alternation(ISSUER_PREFIXES)})"),
        # Dictionary coverage.
        f"1 - length(regexp_replace(lower({value}), {dictionary_pattern}, '')) / greatest(length({value}), 1)",
        matches(value, f"(?i){_regex_alternation(PLACEHOLDER_WORDS)}"),
        # Surrounding context.
        matches(before, rf"{_CREDENTIAL}\w*\W*(?:\w+\W+)?$"),
        matches(
            before,
            rf"""(?:{_PASSWORD}{_NAME_AFFIX}["']?\s*[=:>]+|--{_NAME_AFFIX}{_PASSWORD})\s*["']?$""",
        ),
        matches(
            before, rf"{_CREDENTIAL_NAME}(?i:{_regex_alternation(METADATA_WORDS)})\W*$"
        ),
        matches(f"concat(right({before}, 2), left({after}, 2))", r"^:  \p{L}"),
        matches(
            before,
            rf"(?i)(?:{_regex_alternation(DIGEST_WORDS)})(?:sum|\d*)\W*(?:is\W+)?$",
        ),
        matches(before, r"""(?:[=:]|=>)\s*["']$"""),
        matches(before, r"://[^\s:/@]+:$"),
        matches(
            f"concat_ws(' ', {before}, {after})",
            rf"(?i)(?<![.\w])(?:{_regex_alternation(PLACEHOLDER_WORDS)})(?!\.?\w)",
        ),
        # Path.
        matches(path, f"(?i){_regex_alternation(LOW_RISK_PATHS)}"),
        matches(path, f"(?i){_regex_alternation(SENSITIVE_PATHS)}"),
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _regex_alternation(words: list[str]) -> str:
    return "|".join(word.replace(".", r"\.") for word in words)
