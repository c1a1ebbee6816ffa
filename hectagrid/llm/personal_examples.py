"""Synthetic training data for the PII tagger, for teams with no annotated texts of their own.

Each row is a phrase, with or without personal data, surrounded by filler text. All names, numbers
and keys are randomly generated; none comes from a real person.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from hectagrid.execution import create_local_df

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# In a value format, each wildcard expands to one random character, and ~ to a capitalised word.
_WILDCARDS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits * 2,
}
_DATES = ["19##-0#-1#", "1#.0#.19##", "0#/1#/19##"]

# Formats of the values labelled as personal data, by kind.
_PERSONAL_FORMATS = {
    "name": ["~ ~", "~ ~", "~"],
    "address": [
        f"{n} ~ {suffix}"
        for n in ("#", "##", "####")
        for suffix in ("Street", "Road", "Lane")
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ],
    "birth_date": _DATES,
    "national_id": ["###-##-####"],
    "iban": ["^^## #### #### #### #### ##", "^^" + "#" * 20],
    "access_key": ["^^^^" + "&" * 16],
    "secret": [
        "%" * 16,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 20,
        "*" * 40,
        "key_" + "*" * 24,
    ],
}
# Formats of unlabelled values: hard negatives, and values left to the regex patterns.
_NON_PERSONAL_FORMATS = {
    "number": [
        "#",
        "##",
        "###",
        "####",
        "#.#",
        "##.##",
        "#.#.#",
        "##-##",
        "#" * 9,
        "#" * 16,
    ],
    "grouped": [
        "#### #### #### ####",
        "####-####-####-####",
        "###-#-##-######-#",
        "####-####",
    ],
    "dotted": [
        "###.###.##.###",
        "##.#.###.##",
        "###.##.###.###",
        "~.##@~#.example.org",
    ],
    "code": ["^^^", "^^ ^^-^^ #.#", "^^^ ~ ~", "^^-###"],
    "date": _DATES,
    "digest": ["%" * 8, "%" * 32, "%" * 40],
    "title": ["~", "~ ~", "~ ~ ~"],
}
# Only the surrounding cue words distinguish these kinds from titles, dates and checksums.
_CUE_REQUIRED_KINDS = ("name", "birth_date", "secret")
_PHRASE_TEMPLATES = (
    "Mr {name}",
    "Mrs. {name}",
    "Dr. {name}",
    "Dear {name},",
    "Name: {name}",
    "my name is {name}",
    "signed by {name}",
    "lives at {address}",
    "{address}",
    "Phone: {phone}",
    "call me on {phone}",
    "{phone}",
    "born on {birth_date}",
    "Date of birth: {birth_date}",
    "SSN {national_id}",
    "{national_id}",
    "IBAN: {iban}",
    "{iban}",
    'secret = "{secret}"',
    "api_key={secret}",
    "password: {secret}",
    "'token': '{secret}'",
    "Bearer {secret}",
    "{access_key}",
    *(f"{{{kind}}}" for kind in _NON_PERSONAL_FORMATS),
    "{title}. {title}. {title}",
    "{title}, Version {number}",
    "order {number}",
    "invoice {grouped}",
    "from {dotted}",
    "under {code}",
    "updated on {date}",
    "commit {digest}",
    "{number} {title}",
    "in the name of",
    "the key to",
    "down the road",
    "born in {title}",
    "a call for",
)


def generate_training_examples(
    spark: SparkSession, phrases: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate labelled examples for ``train_tagger``, deterministically for given arguments.

    Each phrase that depends on cue words is followed by hard negatives (decoys): unlabelled
    examples from the same template with the cue words misspelt.
    """
    rng, rows = random.Random(seed), []
    for template in rng.choices(_PHRASE_TEMPLATES, k=phrases):
        rows.append(_generate_example(rng, template))
        if any(f"{{{kind}}}" in template for kind in _CUE_REQUIRED_KINDS):
            rows += [_generate_example(rng, template, decoy=True) for _ in range(2)]
    return create_local_df(spark, rows, LABELLED_SCHEMA)


def _generate_example(
    rng: random.Random, template: str, decoy: bool = False
) -> tuple[str, list[dict]]:
    text = f"{_random_filler(rng)} ".lstrip()
    spans = []
    for literal, kind, _, _ in string.Formatter().parse(template):
        text += _misspell(rng, literal) if decoy else literal
        value = (
            _random_value(
                rng, rng.choice((_PERSONAL_FORMATS | _NON_PERSONAL_FORMATS)[kind])
            )
            if kind
            else ""
        )
        if kind in _PERSONAL_FORMATS and not decoy:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value
    return (
        f"{text}{rng.choice(['', '', '.', ','])} {_random_filler(rng)}".rstrip(),
        spans,
    )


def _misspell(rng: random.Random, text: str) -> str:
    def replace_letter(match: re.Match) -> str:
        return rng.choice("QXZ" if match[0].isupper() else string.ascii_lowercase)

    return re.sub("[A-Za-z]", replace_letter, text)


def _random_value(rng: random.Random, value_format: str) -> str:
    def expand_wildcard(match: re.Match) -> str:
        return (
            _random_word(rng).capitalize()
            if match[0] == "~"
            else rng.choice(_WILDCARDS[match[0]])
        )

    return re.sub(f"[~{re.escape(''.join(_WILDCARDS))}]", expand_wildcard, value_format)


def _random_word(rng: random.Random) -> str:
    length = 1 + int(rng.expovariate(1 / 3) + rng.expovariate(1 / 3))
    return "".join(rng.choices(string.ascii_lowercase + "aeioé", k=length))


def _random_filler(rng: random.Random) -> str:
    """Generate a few filler words, usually styled as prose and sometimes as noisy web text."""
    words = [_random_word(rng) for _ in range(rng.randrange(10))]
    if rng.random() < 0.15:
        noisy_text = rng.choice(["! ", " | ", "** ", " - ", " "]).join(words)
        return rng.choice([noisy_text, noisy_text.upper(), noisy_text.title()])
    punctuation = [""] * rng.choice([1, 8, 8]) + [".", ","]
    prose = " ".join(word + rng.choice(punctuation) for word in words)
    prose = re.sub(r"\. \w", lambda match: match[0].upper(), prose)
    return prose[:1].upper() + prose[1:] if rng.random() < 0.2 else prose
