"""Synthetic labelled findings for bootstrapping a secret scanner before a team has triaged its own.

All values are random strings in the formats of common credentials and typical false positives.
None is, or ever was, a real credential.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from remitlake.llm.secret_scan import DICTIONARY

_ALPHANUMERIC = string.ascii_letters + string.digits
_SECRET_NAMES = (
    "token",
    "secret",
    "api key",
    "access token",
    "client secret",
    "auth token",
    "secret key",
    "key",
)
_PASSWORD_NAMES = ("password", "passwd", "db password", "pwd", "passphrase")
_DIGEST_NAMES = (
    "sha",
    "sha256",
    "md5",
    "commit",
    "checksum",
    "digest",
    "etag",
    "request id",
    "integrity",
    "revision",
)
_ASSIGNMENTS = (
    ('{} = "', '"'),
    ("{}=", ""),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{} = '", "'"),
    ("export {}=", "\n"),
)
_NEUTRAL_PATHS = ("", "", "web", "forum", "src/client.py", "app/main.go", "notes.txt")
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "secrets.toml",
)
_HARMLESS_PATHS = (
    "tests/test_api.py",
    "docs/setup.md",
    "README",
    "examples/demo.js",
    "yarn.lock",
    "go.sum",
)


def generate_starter_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `value`, `before`, `after`, `path` and `is_secret` rows for `train_secret_model`; 40% are secrets."""
    generator = _FindingGenerator(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([generator.finding(i % 5 < 2) for i in range(count)])
    )


class _FindingGenerator(random.Random):
    def finding(self, is_secret: bool) -> dict:
        value, (before, after) = self._secret() if is_secret else self._look_alike()
        likely_paths, unlikely_paths = (
            (_PRODUCTION_PATHS, _HARMLESS_PATHS)
            if is_secret
            else (_HARMLESS_PATHS, _PRODUCTION_PATHS)
        )
        path = self.choice(_NEUTRAL_PATHS * 4 + likely_paths * 3 + unlikely_paths)
        context = {
            "before": f"{self._prose()} {before}",
            "after": f"{after} {self._prose()}",
        }
        return {"value": value, **context, "path": path, "is_secret": is_secret}

    def _secret(self) -> tuple[str, tuple[str, str]]:
        match self.randrange(10):
            case 0 | 1 | 2:
                return self._hex(), self._assigned(_SECRET_NAMES)
            case 3 | 4:
                return self.choice((self._issued_key, self._base64))(), self._assigned(
                    _SECRET_NAMES
                )
            case 5 | 6:
                return self._issued_key(), (
                    self.choice(("", "", "", "Authorization: Bearer ", "my key is ")),
                    "",
                )
            case 7:
                return self._password(), self._assigned(_PASSWORD_NAMES)
            case 8:
                return self._password(), (
                    f"postgres://{self.choice(DICTIONARY)}:",
                    "@db.invalid/app",
                )
        pem_body = "\n".join(
            self._run(_ALPHANUMERIC + "+/", 64, 64) for _ in range(self.randint(2, 12))
        )
        return pem_body, ("PRIVATE KEY-----\n", "\n-----END")

    def _look_alike(self) -> tuple[str, tuple[str, str]]:
        match self.randrange(10):
            case 0 | 1:
                return self.choice(
                    (self._hex, self._hex, self._base64, self._uuid)
                )(), self._assigned(_DIGEST_NAMES)
            case 2:
                return self.choice((self._hex, self._uuid, self._number))(), (
                    self.choice(("", "", "commit ")),
                    "",
                )
            case 3 | 4:
                return self._placeholder(), self._assigned(
                    _SECRET_NAMES + _PASSWORD_NAMES
                )
            case 5:
                return self.choice(
                    (self._identifier, self._long_word, self._number)
                )(), self._assigned(DICTIONARY)
            case 6:
                url_password = self.choice(("password", "secret", "changeme")), (
                    "postgres://user:",
                    "@localhost/app",
                )
                data_uri = self._run(_ALPHANUMERIC + "+/", 80, 600), (
                    'src="data:image/png;base64,',
                    '">',
                )
                return self.choice(
                    (
                        url_password,
                        data_uri,
                        (self._issued_key(), ("example: ", " # dummy value")),
                    )
                )
            case 7:
                return self._identifier(), ("", "")
        return self._long_word(), ("", self.choice(("", ".", ",")))

    def _run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _hex(self) -> str:
        digits = self.randbytes(self.choice((12, 16, 20, 20, 24, 32))).hex()
        return digits.upper() if self.random() < 0.25 else digits

    def _base64(self) -> str:
        return self._run(_ALPHANUMERIC + "+/", 24, 86) + self.choice(("", "=", "=="))

    def _uuid(self) -> str:
        return str(uuid.UUID(bytes=self.randbytes(16)))

    def _number(self) -> str:
        return self._run(string.digits, 8, 30)

    def _issued_key(self) -> str:
        if self.random() < 0.3:
            return "AKIA" + self._run(
                string.ascii_uppercase + self.choice(("234567", string.digits)), 16, 16
            )
        if self.random() < 0.2:
            return "eyJ" + ".".join(
                self._run(_ALPHANUMERIC + "_-", 30, 70) for _ in range(3)
            )
        return self.choice(
            ("ghp_", "sk_live_", "sk-", "xoxb-", "AIza", "glpat-")
        ) + self._run(_ALPHANUMERIC, 20, 48)

    def _password(self) -> str:
        return self._run(_ALPHANUMERIC + "!#%*", 8, 18) + self._run(string.digits, 1, 2)

    def _identifier(self) -> str:
        words = self.choices(DICTIONARY, k=self.randint(2, 6))
        return self.choice(
            (self._styled(words), self._styled(words), "/".join(words), ".".join(words))
        )

    def _placeholder(self) -> str:
        name = self._styled(
            f"{self.choice(('your', 'my', 'insert', 'example'))} {self.choice(_SECRET_NAMES)}".split()
        )
        filler = self.choice("xX*0") * self.randint(8, 40)
        return self.choice(
            (
                name,
                f"<{name}>",
                f"${{{name}}}",
                filler,
                f"[{self._identifier()}]",
                self._identifier(),
            )
        )

    def _long_word(self) -> str:
        """Generate a pseudo-word that mimics a compound in a language the dictionary does not cover."""
        word, min_length = "", self.randint(16, 34)
        while len(word) < min_length:
            word += self._run("bcdfghhklmnnprrssttvwz", 1, 3) + self._run(
                "aeeiouy", 1, self.choice((1, 1, 2))
            )
        return self.choice((word, word, word.capitalize(), word.upper()))

    def _styled(self, words: list[str]) -> str:
        camel_case = words[0] + "".join(word.capitalize() for word in words[1:])
        return self.choice(
            (camel_case, "_".join(words), "-".join(words), "_".join(words).upper())
        )

    def _assigned(self, names: tuple[str, ...]) -> tuple[str, str]:
        before, after = self.choice(_ASSIGNMENTS)
        return before.format(self._styled(self.choice(names).split())), after

    def _prose(self) -> str:
        return " ".join(self.choices(DICTIONARY, k=self.randint(0, 3)))
