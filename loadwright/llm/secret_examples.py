"""Synthetic labelled findings for training a baseline model until a team has its own triaged findings.

Every value is randomly generated in the format of a common credential or a benign look-alike. None
is real. The same random string is a secret after ``auth:`` and benign after ``checksum:``, so the
network has to learn from the context.
"""

import string
import uuid
from collections.abc import Iterator
from random import Random

from loadwright.llm.char_network import Example

SECRET_NAMES = (
    "password passwd pwd passphrase db_pass secret client_secret secret_key api_key apikey access_key "
    "private_key signing_key encryption_key token auth_token access_token auth credentials session_key"
).split()
NON_SECRET_NAMES = (
    "checksum sha256 md5 commit revision etag digest request_id trace_id build version name path file "
    "host class id order_no tracking title label user date integrity note type url color model"
).split()
# Published service credential prefixes, mapped to the number of characters after the prefix.
TOKEN_PREFIXES = {
    "ghp_": 36,
    "gho_": 36,
    "github_pat_": 60,
    "glpat-": 20,
    "sk_live_": 24,
    "sk-": 48,
    "xoxb-": 40,
    "AIza": 35,
    "npm_": 36,
    "hf_": 34,
}
PLACEHOLDERS = (
    "changeme",
    "xxxxxxxx",
    "********",
    "<{0}>",
    "${{{1}}}",
    "YOUR_{1}_HERE",
    "config.{0}",
    "required",
)

_ASSIGNMENT_TEMPLATES = (
    '{} = "',
    "{}=",
    "{}: ",
    '"{}": "',
    "{} = '",
    "--{}=",
    "?{}=",
    "export {}=",
    "{} = ",
)
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_HEX = "0123456789abcdef"
_ONSETS = (
    "b c ch d f g h j k l ll m n nd nt ñ p pf qu r s sch sh st t th tz v w wh z".split()
    + [""] * 6
)
_VOWELS = "a a e e e i i o o u ea ou ie ai y é ü ó".split()


def generate_synthetic_findings(
    count: int = 12_000, seed: int = 0
) -> Iterator[tuple[Example, bool]]:
    """Yield ``(example, is_secret)`` pairs, about 40% of which are secrets."""
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        is_secret = generator.random() < 0.4
        left_context, candidate = (
            generator.secret() if is_secret else generator.harmless()
        )
        filler = generator.prose() if generator.random() < 0.9 else ""
        yield Example(
            filler + left_context, candidate, generator.ending(left_context)
        ), is_secret


class _ExampleGenerator(Random):
    """Random example generator. ``secret`` and ``harmless`` return ``(left_context, candidate)`` pairs."""

    def secret(self) -> tuple[str, str]:
        draw = self.random()
        if draw < 0.25:
            return self.assignment(SECRET_NAMES), self.random_value()
        if draw < 0.45:
            return self.assignment(SECRET_NAMES), self.password()
        if draw < 0.72:
            prefix, length = self.choice(list(TOKEN_PREFIXES.items()))
            return self.any_lead(), prefix + self.chars(_ALPHANUMERIC, length, length)
        if draw < 0.77:
            return self.any_lead(), self.choice(("AKIA", "ASIA")) + self.chars(
                _ALPHANUMERIC[26:], 16, 16
            )
        if draw < 0.83:
            jwt_parts = (
                prefix + self.chars(_ALPHANUMERIC + "-_", 16, 50)
                for prefix in ("eyJ", "eyJ", "")
            )
            return self.any_lead(), ".".join(jwt_parts)
        if draw < 0.89:
            return (
                self.choice(
                    ("Authorization: Bearer ", "Bearer ", "Authorization: Basic ")
                ),
                self.random_value(),
            )
        if draw < 0.96:
            return (
                f"{self.choice(('postgres', 'mysql', 'amqp', 'https'))}://{self.word()}:",
                self.password(),
            )
        return self.armored(
            self.choice(("RSA ", "EC ", "OPENSSH ", "")) + "PRIVATE KEY"
        )

    def harmless(self) -> tuple[str, str]:
        draw = self.random()
        if draw < 0.2:
            return self.assignment(NON_SECRET_NAMES), self.random_value()
        if draw < 0.3:
            name = self.choice(SECRET_NAMES)
            return self.assignment([name]), self.choice(PLACEHOLDERS).format(
                name, name.upper()
            )
        if draw < 0.42:
            return (
                self.assignment([*NON_SECRET_NAMES, *self.words(20)]),
                self.word() + self.word(),
            )
        if draw < 0.46:
            return self.armored(self.choice(("CERTIFICATE", "PUBLIC KEY")))
        if draw < 0.49:
            return "data:image/png;base64,", self.chars(_BASE64, 40, 120)
        return (
            self.assignment(NON_SECRET_NAMES) if draw < 0.62 else ""
        ), self.identifier()

    def identifier(self) -> str:
        words = [
            word.encode("ascii", "ignore").decode() or "a"
            for word in self.words(self.randint(3, 5))
        ]
        number = self.chars(string.digits, 1, 4)
        return self.choice(
            (
                "".join(words).upper(),
                "".join(words[1:]).upper()
                + self.choice(("", "."))
                + self.chars(string.ascii_lowercase, 2, 5),
                "".join(map(str.capitalize, words)),
                self.choice("_-./").join([*words, number]),
                self.choice("_.").join(words).upper(),
                f"/{'/'.join(words)}{number}.html",
                f"{words[0]}{number}.{words[1]}.{self.choice(('com', 'org', 'net'))}",
                f"{words[0]}{number}.example.com",
                self.chars(string.digits, 13, 20),
                self.choice("-.").join(self.chars(string.digits, 2, 4) for _ in words),
                str(uuid.UUID(int=self.getrandbits(128))),
            )
        )

    def random_value(self) -> str:
        alphabet = self.choice((_ALPHANUMERIC, _BASE64, _HEX, _ALPHANUMERIC + "-_"))
        return self.chars(alphabet, 10, 48) + self.choice(("", "=", "==")) * (
            alphabet == _BASE64
        )

    def password(self) -> str:
        if self.random() < 0.4:
            return self.chars(_ALPHANUMERIC + "!#$%&*", 8, 18)
        word = self.choice((str, str.capitalize))(self.word() + self.word())
        return word + self.chars(string.digits, 1, 4) + self.chars("!#$%&*", 0, 1)

    def assignment(self, names: list[str]) -> str:
        name = self.choice(("", "", self.word() + "_")) + self.choice(names)
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.choice((str, str, str.upper, str.capitalize))(name)
        )

    def any_lead(self) -> str:
        return self.choice(
            ("", "", self.assignment(SECRET_NAMES), self.assignment(NON_SECRET_NAMES))
        )

    def armored(self, label: str) -> tuple[str, str]:
        return f"-----BEGIN {label}-----\n", "\n".join(
            self.chars(_BASE64, 64, 64) for _ in range(2)
        )

    def ending(self, left_context: str) -> str:
        if left_context.endswith("-----\n"):
            return "\n-----END"
        if "://" in left_context:
            return f"@{self.word()}.example.com"
        quote = left_context[-1] if left_context.endswith(("'", '"')) else ""
        return quote + self.choice(
            (
                "",
                *(
                    separator + self.prose()
                    for separator in (" ", " ", "\n", ", ", "!! ")
                ),
            )
        )

    def prose(self) -> str:
        apply_case = self.choice((str, str, str, str.capitalize, str.upper))
        separators = self.choice(
            ([" "] * 8 + [", ", ". ", ".\n"],) * 4
            + (["!! ", " | ", "### ", "\n", " 42 "],)
        )
        return "".join(
            apply_case(word) + self.choice(separators)
            for word in self.words(self.randint(1, 6))
        )

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def word(self) -> str:
        num_syllables = self.randint(1, 3)
        syllables = map(
            str.__add__,
            self.choices(_ONSETS, k=num_syllables),
            self.choices(_VOWELS, k=num_syllables),
        )
        return "".join(syllables) + self.choice(("", "", "n", "r", "s", "t", "ng"))

    def chars(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
