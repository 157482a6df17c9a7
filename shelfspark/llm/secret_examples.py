"""Synthetic labelled examples for the secret tagger.

A corpus has no ground-truth labels for its secrets, so examples are generated by injecting random fake secrets and
harmless lookalikes (hard negatives) into the corpus's own prose.
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits

# In the templates below, <name> expands to a word and <alphabet min max> to between min and max random characters.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "upperhex": "0123456789ABCDEF",
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "urlsafe": _ALPHANUMERIC + "-_",
}
_PLACEHOLDER_RE = re.compile(r"<(\w+)(?: (\d+) (\d+))?>")

# Published access key formats, which are secrets in any context.
_API_KEY_TEMPLATES = (
    *(
        "AKIA<upper 16 16>",
        "ghp_<mixed 36 36>",
        "glpat-<urlsafe 20 20>",
        "AIza<urlsafe 35 35>",
        "hf_<mixed 34 34>",
    ),
    *(
        "xoxb-<digit 10 13>-<digit 10 13>-<mixed 24 24>",
        "sk_live_<mixed 24 32>",
        "sk-<mixed 32 48>",
    ),
    *(
        "npm_<mixed 36 36>",
        "eyJ<urlsafe 17 40>.eyJ<urlsafe 20 60>.<urlsafe 43 43>",
        "<base64 32 64>",
        "<mixed 24 48>",
    ),
)
# Values that are secrets only in certain contexts, followed by those contexts.
_SECRET_VALUE_TEMPLATES = (
    "<hex 12 64>",
    "<upperhex 16 40>",
    "<mixed 8 20>",
    "<lower 10 32>",
    "<base64 22 43>=",
    "<Name><digit 2 4>",
)
_CONTEXT_TEMPLATES = (
    *(
        "{cue}={}",
        '{cue} = "{}"',
        "{cue}: {}",
        '"{cue}": "{}",',
        "{cue}='{}'",
        "\n{cue}={}\n",
        "--{cue} {}",
    ),
    *(
        "{cue} is {}",
        "Authorization: Bearer {}",
        "Authorization: Basic {}",
        "<name>://<name>:{}@<name>.example/<name>",
    ),
)
_SECRET_KEYWORDS = (
    *(
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "secret",
        "token",
        "api_key",
        "apikey",
        "access_key",
        "auth_token",
    ),
    *("client_secret", "private_key", "secret_key", "db_pass", "credentials"),
)
_PRIVATE_KEY_TEMPLATE = (
    "\n-----BEGIN {cue}PRIVATE KEY-----\n{}\n-----END {cue}PRIVATE KEY-----\n",
    "<base64 64 64>\n<base64 64 64>\n<base64 8 40>=",
)
_NEGATIVE_TEMPLATES = (
    *(
        "<name>.<digit 1 3>@<name><digit 0 1>.example.com",
        "+<digit 1 2> (<digit 3 3>) <digit 3 3>-<digit 4 4>",
    ),
    *(
        "<digit 1 3>.<digit 1 3>.<digit 1 3>.<digit 1 3>",
        "<digit 1 20>",
        "<digit 4 4>-<digit 2 2>-<digit 2 2>",
    ),
    *(
        "https://www.<name>.org/<name>/<name>-<name>-<digit 2 6>?id=<digit 1 8>",
        "v<digit 1 2>.<digit 1 2>.<digit 1 2>",
    ),
    *(
        "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
        "commit <hex 7 12>",
        "#<hex 6 6>",
        "<NAME>-<upper 2 8>",
    ),
    *(
        "<name><Name><Name><Name>();\n",
        "<Name><Name><digit 1 2><Name>",
        "<name>_<name>_<name>_<digit 1 4>",
    ),
    *(
        "<NAME>_<NAME>",
        "<name><name><name><name>",
        "<NAME><NAME><NAME>",
        "/usr/<name>/<name><digit 1 2>/<Name>.py",
    ),
    *(
        "\n<name>=<digit 1 6>\n",
        '<name> = "<name>"',
        '"<name>": "<Name>",',
        "<name>: <name>",
        "id=<lower 4 12>",
    ),
    *(
        "<name>=<name><digit 1 2>",
        "{cue} = null",
        "{cue} = None",
        "{cue}: true",
        '{cue} = ""',
        "{cue}=$<NAME>",
    ),
    *(
        "{cue}: ********",
        "{cue} is <name>",
        "the {cue} <name>",
        '{cue} = environ["<NAME>"]',
        "{cue}=[REDACTED]",
    ),
)
_PROSE_WORD_RE = re.compile(r"(?:[^\W\d_A-Z]+|[^\W\d_a-z]+|[A-Z][^\W\d_A-Z]+)[^\w=:]*")


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, str, str]]:
    """Yield (prefix, secret, suffix) tuples. The secret is empty for negative examples.

    Only plain words from the passages are used, so that real secrets in them are not labelled as negatives.
    """
    rng = Random(seed)
    tokenized_passages = [
        words
        for passage in passages
        if (words := list(filter(_PROSE_WORD_RE.fullmatch, passage.split())))
    ]
    for words in islice(cycle(tokenized_passages or [["text"]]), count):
        context, secret = _sample_template(rng)
        prefix, suffix = (
            _render_template(part, words, rng) for part in context.split("{}")
        )
        position = rng.randint(0, len(words))
        left_words = words[max(0, position - rng.randint(0, 10)) : position]
        right_words = words[position : position + rng.randint(0, 10)]
        yield " ".join([*left_words, prefix]), _render_template(
            secret, words, rng
        ), " ".join([suffix, *right_words])


def _sample_template(rng: Random) -> tuple[str, str]:
    keyword = rng.choice((str.lower, str.lower, str.upper))(
        rng.choice(_SECRET_KEYWORDS)
    )
    draw = rng.random()
    if draw < 0.55:
        context = rng.choice(_NEGATIVE_TEMPLATES) + "{}"
        secret = ""
    elif draw < 0.7:
        context = rng.choice(("{}", "{}", "{}.", '"{}"', "<name>={}"))
        secret = rng.choice(_API_KEY_TEMPLATES)
    elif draw < 0.97:
        context = rng.choice(_CONTEXT_TEMPLATES)
        secret = rng.choice(_SECRET_VALUE_TEMPLATES * 3 + _API_KEY_TEMPLATES)
    else:
        (context, secret), keyword = _PRIVATE_KEY_TEMPLATE, rng.choice(
            ("", "RSA ", "OPENSSH ")
        )
    distractors = [
        rng.choice(_NEGATIVE_TEMPLATES) if rng.random() < 0.25 else "" for _ in range(2)
    ]
    return (
        f"{distractors[0]} {context} {distractors[1]}".replace("{cue}", keyword),
        secret,
    )


def _render_template(template: str, words: Sequence[str], rng: Random) -> str:
    def expand(placeholder: re.Match) -> str:
        kind, min_length, max_length = placeholder.groups()
        if kind in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[kind], k=rng.randint(int(min_length), int(max_length))
                )
            )
        word = "".join(filter(str.isalpha, rng.choice(words)))
        return {"name": word.lower(), "Name": word.capitalize(), "NAME": word.upper()}[
            kind
        ]

    return _PLACEHOLDER_RE.sub(expand, template)
