"""Synthetic training data to bootstrap the secret scanner and URL filter until a team has its own labels.

Examples are generated from the templates below with a fixed seed. All credentials are random and all
URLs are built from common words; none were taken from a real account or site.
"""

from __future__ import annotations

import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_BASE64_URL = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"

# Common words in prose and code.
_WORDS = """
    the and for with from this that into about after before your here please use set get new old user name
    account service client server request response handler manager factory builder config default value
    index table order item file data list create update delete check report message session storage
    summer winter dragon monkey shadow welcome master orange
""".split()

# The onsets, vowels and codas of a random syllable.
_SYLLABLE_PARTS = [
    ["", "ch", "sh", "st", "th", *"bcdfghjklmnprstvwz"],
    list("aeiou"),
    ["", *"lnrst"],
]

# Variable names for credentials, and for harmless values that resemble credentials.
_SECRET_NAMES = """
    password passwd pwd passphrase db_password secret client_secret secret_key token access_token auth_token
    api_key apiKey access_key private_key credentials auth
""".split()
_HARMLESS_NAMES = """
    commit revision sha sha256 md5 checksum digest hash etag integrity uuid request_id trace_id build version
    cache_key primary_key sort_key public_key
""".split()

# Token formats of well-known services: (prefix, suffix alphabet, suffix length).
_TOKEN_FORMATS = [
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _BASE64_URL, 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _BASE64_URL, 20),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC, 40),
]

# Credential placeholders used in documentation and code.
_PLACEHOLDERS = """
    changeme password example your_api_key_here <your-token> INSERT_SECRET_HERE ${DB_PASSWORD} $ACCESS_TOKEN
    {{secret}} os.environ[ process.env.API_KEY settings.SECRET_KEY get_token() ******** xxxxxxxxxxxxxxxx
    0000000000000000 1234567890abcdef [SECRET] REDACTED required string undefined
""".split()

# Source paths for findings: production files, tests and documentation, and paths with no signal.
_LIVE_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "src/client.js",
    "scripts/backup.sh",
]
_SAMPLE_PATHS = [
    "tests/test_login.py",
    "test/fixtures/users.json",
    "docs/example.md",
    "examples/sample.env",
]
_OTHER_PATHS = ["", "", "", "forum/thread", "web/page", "notes.txt"]

# Topics usually excluded from a training corpus: gambling, adult content, drug spam, piracy, scams and trackers.
_BLOCKED_TOPIC_WORDS = """
    casino poker slots roulette jackpot bet bets betting bingo lotto gambling
    porn xxx adult sex escort nude camgirls hookup
    pills viagra cialis pharma steroids
    warez torrent keygen cracked replica counterfeit
    payday loans giveaway prize spam scam phishing malware
    ads adserver tracker popunder
""".split()
_SPAM_WORDS = "free cheap best win hot top online live bonus buy fast now".split()
_ALLOWED_TOPIC_WORDS = """
    news science history library museum university school health travel recipes garden weather sports music
    books docs wiki forum research software council journal review market photo film nature energy language
    cooking fishing hiking learning reading clothing publishing engineering knitting gardening
    alphabet essex sussex between window freedom hotel pillar roads downloads
""".split()


def generate_labelled_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate findings (`path`, `before`, `candidate`, `after`, `is_secret`), about half of which are secrets."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_random_finding(rng) for _ in range(count)])
    )


def generate_labelled_urls(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate (`url`, `blocked`) rows, about a third of which have a blocked topic in the host or path."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_random_labelled_url(rng) for _ in range(count)])
    )


def _random_finding(rng: Random) -> dict[str, str | bool]:
    is_secret = rng.random() < 0.45
    prefix, candidate, suffix = (
        _random_secret(rng) if is_secret else _random_false_positive(rng)
    )
    path = rng.choice(_LIVE_PATHS + _OTHER_PATHS + ([] if is_secret else _SAMPLE_PATHS))
    before = f"{_random_prose(rng)} {prefix}"
    after = f"{suffix} {_random_prose(rng)}"
    if rng.random() < 0.1:
        before = before.upper()
        candidate = candidate.upper()
        after = after.upper()
    return {
        "path": path,
        "before": before,
        "candidate": candidate,
        "after": after,
        "is_secret": is_secret,
    }


def _random_secret(rng: Random) -> tuple[str, str, str]:
    """Return a random credential with its context, as (preceding text, credential, following text)."""
    prefix, alphabet, length = rng.choice(_TOKEN_FORMATS)
    service_token = prefix + _random_string(rng, alphabet, length)
    jwt = ".".join(
        "eyJ" + _random_string(rng, _BASE64_URL, rng.randint(20, 60)) for _ in range(3)
    )
    key = _random_string(
        rng,
        rng.choice([_HEX, _HEX, _ALPHANUMERIC, _BASE64]),
        rng.choice([16, 24, 32, 40, 40, 64]),
    )
    weak_password = f"{_random_word(rng).capitalize()}{rng.randint(1, 9999)}{rng.choice(['', '!', '#'])}"
    password = rng.choice(
        [
            weak_password,
            _random_string(rng, _ALPHANUMERIC + "!#$%*", rng.randint(8, 20)),
        ]
    )
    pem_body = "\n".join(
        _random_string(rng, _BASE64, 64) for _ in range(rng.randint(1, 12))
    )
    return rng.choice(
        [
            *(
                _random_assignment(rng, _SECRET_NAMES, value)
                for value in (service_token, key, key, key, password, password)
            ),
            ("", service_token, ""),
            ("", rng.choice([service_token, jwt]), ""),
            (
                "Authorization: Bearer ",
                rng.choice([jwt, service_token, _random_string(rng, _HEX, 40)]),
                "",
            ),
            (
                f"postgres://{_random_word(rng)}:",
                password,
                f"@{_random_word(rng)}.example.com/{_random_word(rng)}",
            ),
            (
                "",
                f"-----BEGIN RSA PRIVATE KEY-----\n{pem_body}\n-----END RSA PRIVATE KEY-----",
                "",
            ),
        ]
    )


def _random_false_positive(rng: Random) -> tuple[str, str, str]:
    """Return a non-secret candidate in the same format as `_random_secret`."""
    words = rng.choices(_WORDS, k=rng.randint(3, 7))
    checksum = _random_string(rng, _HEX, rng.choice([32, 40, 64]))
    unique_id = str(uuid.UUID(int=rng.getrandbits(128)))
    identifier = rng.choice(
        ["_".join(words), "-".join(words), "".join(map(str.capitalize, words))]
    )
    url_path = "/".join(
        [
            *words[:2],
            str(rng.randint(1, 2030)),
            "-".join(_random_word(rng) for _ in words[1:]),
        ]
    )
    long_word = "".join(_random_word(rng) for _ in range(rng.randint(3, 7)))
    blob = _random_string(rng, _BASE64, rng.randint(60, 400))
    filler = rng.choice(
        [
            _random_string(rng, string.digits, 24),
            rng.choice("-_/+x0") * rng.randint(20, 80),
        ]
    )
    return rng.choice(
        [
            *(
                _random_assignment(rng, _HARMLESS_NAMES, value)
                for value in (checksum, unique_id)
            ),
            *(
                _random_assignment(rng, _SECRET_NAMES, value)
                for value in (rng.choice(_PLACEHOLDERS), identifier)
            ),
            *(
                ("", value, "")
                for value in (checksum, unique_id, identifier, url_path, filler)
            ),
            ("", rng.choice([long_word, long_word.capitalize()]), ""),
            (f"{rng.choice(_HARMLESS_NAMES)} ", checksum, ""),
            (rng.choice(["data:image/png;base64,", "ssh-rsa "]), blob, ""),
            (
                f"mysql://{_random_word(rng)}:",
                rng.choice(_PLACEHOLDERS),
                "@localhost/example",
            ),
        ]
    )


def _random_assignment(
    rng: Random, names: list[str], value: str
) -> tuple[str, str, str]:
    quote = rng.choice(['"', "'", ""])
    return f"{rng.choice(names)}{rng.choice([' = ', '=', ': '])}{quote}", value, quote


def _random_labelled_url(rng: Random) -> dict[str, str | bool]:
    def random_slug(topic: str) -> str:
        parts = [
            topic,
            *rng.choice(
                [
                    [],
                    [rng.choice(_SPAM_WORDS)],
                    [_random_word(rng)],
                    [str(rng.randint(1, 999))],
                ]
            ),
        ]
        return rng.choice(["-", ""]).join(rng.sample(parts, len(parts)))

    is_blocked = rng.random() < 1 / 3
    topics = [
        rng.choice([rng.choice(_ALLOWED_TOPIC_WORDS), _random_word(rng)])
        for _ in range(2)
    ]
    topic_in_path = rng.random() < 0.25
    if is_blocked:
        topics[topic_in_path] = rng.choice(_BLOCKED_TOPIC_WORDS)
    subdomain = rng.choice(["", "", "www.", "m.", "blog.", "shop."])
    parent_domain = rng.choice(["", ".example"])
    host = f"{subdomain}{random_slug(topics[0])}{parent_domain}.{rng.choice(['com', 'org', 'net', 'info', 'io', 'de'])}"
    page = random_slug(topics[1]) if topic_in_path else str(rng.randint(1, 99999))
    path = f"/{rng.choice(['', 'en/', 'de/', 'fr/', 'es/', 'page/'])}{page}{rng.choice(['', '/', '.html'])}"
    return {"url": f"https://{host}{path}", "blocked": is_blocked}


def _random_prose(rng: Random) -> str:
    return " ".join(_random_word(rng) for _ in range(rng.randint(0, 5)))


def _random_word(rng: Random) -> str:
    """Return a common word, or a pseudoword of random syllables that simulates other languages."""
    syllables = map(rng.choice, _SYLLABLE_PARTS * rng.randint(2, 3))
    return rng.choice([rng.choice(_WORDS), "".join(syllables)])


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
