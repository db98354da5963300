"""Synthetic labelled training data for the secret tagger, as leaked credentials can't be collected.

Every value is randomly generated in a publicly documented format, and none is a real credential.
"""

import random
import string

ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"
URL_SAFE = ALPHANUMERIC + "-_"
HEX = "0123456789abcdef"

# Service-specific key prefixes, and variable names for secret and non-secret values.
KEY_PREFIXES = (
    "ghp_ gho_ glpat- sk_live_ sk- rk_live_ xoxb- xoxp- AIza npm_ hf_ SG.".split()
)
SECRET_NAMES = (
    """password passwd pwd passphrase secret token api_key apikey access_key auth
    client_secret private_key db_pass credentials signing_key session_token""".split()
)
NON_SECRET_NAMES = (
    """name user host port version id path url email date timeout title phone card
    request_id commit colour order address license""".split()
)
PLACEHOLDERS = ["null", "true", "****", "${SECRET}", "<hidden>", "''", "none"]

# Templates for generic assignments, and for contexts that imply the value is a secret.
ASSIGNMENT_TEMPLATES = [
    '{name} = "{value}"',
    "{name}={value}",
    "export {name}='{value}'",
    '"{name}": "{value}",',
    "{name}: {value}",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "the {name} is {value}",
    "https://{word}.example.com/v1/{word}?{name}={value}&page=2",
]
SECRET_CONTEXT_TEMPLATES = [
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{word}:{value}@db.example.com:5432/{word}",
    "log in as {word} with password {value}",
]

Example = tuple[str, list[tuple[int, int]]]


class SyntheticExampleGenerator:
    """Generates lines with synthetic secrets and hard negatives, using words from a corpus."""

    def __init__(self, words: list[str], seed: int):
        self._draw = random.Random(seed)
        self._words = words or NON_SECRET_NAMES

    def plant(self, passages: list[str], separator: str) -> Example:
        """Inject a line after each passage, returning the text and its secrets' byte ranges."""
        text, secret_ranges = "", []
        for passage in passages:
            prefix, secret, suffix = self._line()
            text += passage + separator + prefix
            if secret:
                secret_ranges.append(
                    (len(text.encode()), len((text + secret).encode()))
                )
            text += secret + suffix + separator
        return text, secret_ranges

    def _line(self) -> tuple[str, str, str]:
        """Generate a line as (prefix, secret, suffix). Negative examples have an empty secret."""
        rng = self._draw
        if rng.random() < 0.02:
            body = "\n".join(
                self._random(BASE64, 64, 64) for _ in range(rng.randint(2, 5))
            )
            pem_label = rng.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
            return (
                f"-----BEGIN {pem_label}-----\n",
                body,
                f"\n-----END {pem_label}-----",
            )
        is_secret = rng.random() < 0.45
        if is_secret:
            variants = [
                (
                    ASSIGNMENT_TEMPLATES + SECRET_CONTEXT_TEMPLATES,
                    SECRET_NAMES,
                    self._key(),
                ),
                (
                    ASSIGNMENT_TEMPLATES + SECRET_CONTEXT_TEMPLATES,
                    SECRET_NAMES,
                    self._password(),
                ),
                (["{value}"], SECRET_NAMES, self._key()),
            ]
        else:
            variants = [
                *[(ASSIGNMENT_TEMPLATES, NON_SECRET_NAMES, self._look_alike())] * 2,
                *[(["{value}"], NON_SECRET_NAMES, self._look_alike())] * 3,
                (ASSIGNMENT_TEMPLATES, SECRET_NAMES, rng.choice(PLACEHOLDERS)),
                (
                    ["the {name} is {value}", "a {name} {value}"],
                    SECRET_NAMES,
                    self._word(),
                ),
            ]
        templates, names, value = rng.choice(variants)
        name = rng.choice([str.lower, str.upper])(rng.choice(names))
        template_parts = rng.choice(templates).split("{value}")
        prefix, suffix = (
            part.format(name=name, word=self._word()) for part in template_parts
        )
        return (prefix, value, suffix) if is_secret else (prefix + value, "", suffix)

    def _key(self) -> str:
        rng, random_string = self._draw, self._random
        return rng.choice(
            [
                rng.choice(KEY_PREFIXES) + random_string(ALPHANUMERIC, 20, 48),
                rng.choice(KEY_PREFIXES) + random_string(URL_SAFE, 20, 48),
                f"xoxb-{random_string(string.digits, 10, 13)}-{random_string(ALPHANUMERIC, 24, 24)}",
                "AKIA" + random_string(string.ascii_uppercase + string.digits, 16, 16),
                "eyJ" + ".".join(random_string(URL_SAFE, 18, 44) for _ in range(3)),
                random_string(BASE64, 22, 60) + "=" * rng.randint(0, 2),
                random_string(ALPHANUMERIC, 20, 40),
                random_string(HEX, 32, 64),
            ]
        )

    def _password(self) -> str:
        random_string = self._random
        word_based = (
            self._word().title()
            + random_string(string.digits, 2, 4)
            + random_string("!#$%*", 0, 1)
        )
        return self._draw.choice(
            [word_based, random_string(ALPHANUMERIC + "!#$%*", 8, 18)]
        )

    def _look_alike(self) -> str:
        rng, word = self._draw, self._word

        def random_groups(alphabet: str, separator: str, *sizes: int) -> str:
            return separator.join(self._random(alphabet, size, size) for size in sizes)

        digits = string.digits
        number = rng.randrange(10 ** rng.randint(1, 4))
        return rng.choice(
            [
                word(),
                f"{word().title()}{number}",
                word() + word().title() + word().title(),
                "_".join([word(), word()]).upper(),
                " ".join(word() + rng.choice(string.punctuation) * 3 for _ in range(3)),
                f"{word()}{rng.choice('._')}{number}@{word()}{rng.randrange(10)}.example.org",
                f"https://www.example.com/{word()}/{number}/{word()}-{word()}.html",
                self._random(digits, 1, 19),
                "+"
                + random_groups(digits, rng.choice("- "), rng.randint(1, 2), 3, 3, 4),
                random_groups(digits, rng.choice("- "), 4, 4, 4, 4),
                ".".join(str(rng.randrange(256)) for _ in range(rng.randint(2, 4))),
                f"{random_groups(digits, '-', 4, 2, 2)}T{random_groups(digits, ':', 2, 2, 2)}Z",
                random_groups(HEX, "-", 8, 4, 4, 4, 12),
                self._random(HEX, 6, 10),
            ]
        )

    def _word(self) -> str:
        return self._draw.choice(self._words)

    def _random(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._draw.choices(alphabet, k=self._draw.randint(min_length, max_length))
        )
