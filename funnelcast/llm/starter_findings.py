"""Synthetic labelled findings for training the secret classifier until reviewed findings are available.

All values come from a seeded random generator. They follow the published formats of real credentials and of
common false positives. Reviewed findings can supplement or replace them.
"""

import json
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.secret_features import METADATA_WORDS, CONTEXT_CHARS, DICTIONARY

_HEX = "0123456789abcdef"
_ALPHANUMERIC = ascii_letters + digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_CONSONANTS = "b c d f g h k l m n p r s t v w z ch ck ll nd ng nt pf rr sch sh st th tr tz wh".split()
_VOWELS = "a e e e i o u y ai au ea ei ie io ou".split()

_CREDENTIAL_NAMES = "token api_key apiKey secret client_secret access_token auth_token SECRET_KEY password".split()
_PASSWORD_NAMES = "password passwd pwd DB_PASSWORD passphrase SMTP_PASS password_live adminPassword".split()
_DIGEST_NAMES = "sha1 sha256 md5 checksum hash digest commit revision etag uuid request_id fingerprint".split()
_PLACEHOLDERS = [
    "your_api_key_here",
    "YOUR-ACCESS-TOKEN",
    "<insert-token-here>",
    "${SECRET_KEY}",
    "{{password}}",
    "os.environ[",
    "getPassword()",
    "settings.api_key",
    "changeme",
    "********",
    "x" * 32,
    "0" * 40,
]
_LOW_RISK_FILES = "tests/test_login.py spec/client_spec.rb fixtures/users.json docs/setup.md examples/demo.js".split()
_OTHER_FILES = [
    None,
    "web",
    "forum",
    "news",
    "src/main.go",
    "notes.txt",
    ".env",
    "config/prod.yml",
    "deploy/run.sh",
]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``value``, ``before`` and ``after`` context, ``path`` and ``is_secret``; half are secrets."""
    generator = _FindingGenerator(seed)
    rows = [generator.finding(is_secret=i % 2 == 0) for i in range(count)]
    schema = "array<struct<value: string, before: string, after: string, path: string, is_secret: boolean>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )


class _FindingGenerator(Random):
    """Generates synthetic values and their contexts. A context is the (prefix, suffix) pair surrounding a value."""

    def finding(self, is_secret: bool) -> dict:
        path = self.choice(_LOW_RISK_FILES if self.random() < 0.15 else _OTHER_FILES)
        value, (prefix, suffix) = (
            self.secret(path) if is_secret else self.look_alike(path)
        )
        before = f"{self.prose()} {prefix}"
        after = f"{suffix} {self.prose()}"
        if self.random() < 0.08:
            value = value.upper()
            before = before.upper()
            after = after.upper()
        text_fields = {
            "value": value,
            "before": before[-CONTEXT_CHARS:],
            "after": after[:CONTEXT_CHARS],
        }
        return text_fields | {"path": path, "is_secret": is_secret}

    def secret(self, path: str | None) -> tuple[str, tuple[str, str]]:
        no_context = ("", "")
        credential_context = self.assigned(_CREDENTIAL_NAMES)
        options = [
            (self.issued_key(), no_context),
            (
                self.issued_key(),
                self.choice(
                    [no_context, credential_context, self.assigned([self.word()])]
                ),
            ),
            (
                self.random_key(),
                self.choice(
                    [no_context, credential_context, ("Authorization: Bearer ", "")]
                ),
            ),
            (self.digest(), credential_context),
            (
                self.digest(),
                self.choice([credential_context, (f'{self.word()} = "', '"')]),
            ),
            (self.uuid(), credential_context),
            (self.password(), (f"postgres://{self.word()}:", f"@{self.word()}.net/db")),
        ]
        if path not in _LOW_RISK_FILES:
            prefix, suffix = self.given(_PASSWORD_NAMES)
            passphrase = self.choice(["", "-", " " if suffix else ""]).join(
                self.word() for _ in range(self.randint(2, 4))
            )
            options.append(
                (self.password(), self.given([*_PASSWORD_NAMES, "secret", "token"]))
            )
            options.append(
                (
                    self.choice([self.word(self.randint(6, 14)), passphrase]),
                    (prefix, suffix or "\n"),
                )
            )
        return self.choice(options)

    def look_alike(self, path: str | None) -> tuple[str, tuple[str, str]]:
        no_context = ("", "")
        credential_context = self.assigned(_CREDENTIAL_NAMES)
        password_context = self.given(_PASSWORD_NAMES)
        metadata_context = self.assigned(
            [
                f"{self.choice(_CREDENTIAL_NAMES + _PASSWORD_NAMES)}_{self.choice(METADATA_WORDS)}"
            ]
        )
        generic_context = self.choice(
            [
                no_context,
                no_context,
                self.assigned([self.word()]),
                (f"the {self.choice(_CREDENTIAL_NAMES)} ", ""),
            ]
        )
        options = [
            (self.word(self.randint(20, 34)), generic_context),
            (self.word(self.randint(20, 26)).capitalize(), no_context),
            (self.word(self.randint(20, 26)).upper(), no_context),
            (self.identifier(), generic_context),
            (
                self.identifier(),
                self.choice(
                    [credential_context, ("https://www.site.", ""), ("", ' = "')]
                ),
            ),
            (self.text(digits, 20, 40), no_context),
            (
                self.digest(),
                self.choice(
                    [
                        no_context,
                        self.assigned(_DIGEST_NAMES),
                        (f"{self.choice(_DIGEST_NAMES)} ", ""),
                    ]
                ),
            ),
            (self.choice([self.uuid(), self.digest()]), self.assigned(_DIGEST_NAMES)),
            (self.uuid(), no_context),
            (
                self.text(_BASE64, 40, 400),
                self.choice([("data:image/png;base64,", '"'), ('integrity="', '"')]),
            ),
            (
                self.choice(_PLACEHOLDERS),
                self.choice(
                    [
                        credential_context,
                        password_context,
                        ("postgres://user:", "@localhost/db"),
                    ]
                ),
            ),
            (
                self.choice([word for word in DICTIONARY if len(word) >= 6]),
                self.choice([credential_context, password_context]),
            ),
            (
                self.choice(" ._").join(self.sample(DICTIONARY, self.randint(2, 4))),
                password_context,
            ),
            (
                self.choice([self.word(self.randint(6, 14)), self.identifier()]),
                metadata_context,
            ),
            (
                self.word(self.randint(6, 14)),
                (f"{self.choice(_CREDENTIAL_NAMES + _PASSWORD_NAMES[:1] * 6)}: ", ""),
            ),
            (
                self.issued_key()[:13] + self.choice(["EXAMPLE", "X" * 12]),
                self.choice([no_context, credential_context]),
            ),
        ]
        if path in _LOW_RISK_FILES:
            options += [(self.password(), password_context)] * 3
            options += [
                (
                    self.random_key(),
                    (f"a dummy {credential_context[0]}", credential_context[1]),
                )
            ] * 3
        return self.choice(options)

    def assigned(self, names: list[str]) -> tuple[str, str]:
        quote = self.choice(['"', '"', "'", ""])
        return (
            self.choice(names) + self.choice([" = ", "=", ": ", '": ']) + quote,
            quote,
        )

    def given(self, names: list[str]) -> tuple[str, str]:
        """Return the context for an assignment or, less often, an XML element or a command-line option."""
        name = self.choice(names)
        return self.choice(
            [
                *[self.assigned([name])] * 6,
                (f"<{name}>", f"</{name}>"),
                (f"--{name} ", ""),
            ]
        )

    def issued_key(self) -> str:
        pem_body = "\n".join(self.text(_BASE64, 64) for _ in range(self.randint(1, 6)))
        return self.choice(
            [
                self.choice(["AKIA", "ASIA"])
                + self.text(ascii_uppercase + "234567", 16),
                "AKIA" + self.text(ascii_uppercase + digits, 16),
                self.choice(["ghp_", "gho_", "ghs_"]) + self.text(_ALPHANUMERIC, 36),
                self.choice(["sk_live_", "sk-", "glpat-"])
                + self.text(_ALPHANUMERIC, 20, 48),
                f"xoxb-{self.text(digits, 10, 13)}-{self.text(digits, 10, 13)}-{self.text(_ALPHANUMERIC, 24)}",
                "AIza" + self.text(_URL_SAFE, 35),
                f"eyJ{self.text(_URL_SAFE, 33)}.eyJ{self.text(_URL_SAFE, 30, 90)}.{self.text(_URL_SAFE, 43)}",
                f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
            ]
        )

    def random_key(self) -> str:
        return self.text(self.choice([_ALPHANUMERIC, _BASE64, _URL_SAFE]), 24, 64)

    def digest(self) -> str:
        return self.text(_HEX, self.choice([32, 40, 64]))

    def uuid(self) -> str:
        return "-".join(self.text(_HEX, length) for length in (8, 4, 4, 4, 12))

    def password(self) -> str:
        memorable = self.choice([str.lower, str.capitalize])(self.word(6)) + self.text(
            digits, 1, 4
        )
        return self.choice(
            [
                memorable + self.text("!#*", 0, 1),
                self.text(_ALPHANUMERIC + "!#*", 8, 20),
            ]
        )

    def identifier(self) -> str:
        parts = [
            self.choice([self.choice(DICTIONARY), self.word()])
            for _ in range(self.randint(4, 7))
        ]
        parts += [self.text(digits, 1, 5)] * (self.random() < 0.3)
        return self.choice(
            [
                "".join(map(str.capitalize, parts)),
                *(separator.join(parts) for separator in "_-/"),
            ]
        )

    def word(self, length: int = 0) -> str:
        length, letters = length or self.randint(2, 9), ""
        while len(letters) < length:
            letters += self.choice(_VOWELS) + "".join(
                self.choices(_CONSONANTS, k=self.choice([1, 1, 1, 2, 3]))
            )
        return letters[-length:]

    def prose(self) -> str:
        return " ".join(self.word() for _ in range(self.randint(0, 8)))

    def text(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )
