"""Synthetic training examples for corpora that have no personal data (PII) labels.

All names, numbers and secrets are randomly generated. The tagger uses only word shapes and cue
words as features, so synthetic words train it as well as real ones.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

# Template syntax: "<kind|...>" is a labelled span, "(a/b)" is a choice, and "#" is a digit.
# "{W}", "{w}" and "{U}" are capitalised, lower-case and upper-case words. Other placeholders in
# braces are random strings.
_PII_TEMPLATES = (
    "(Mr./Mrs./Ms./Dr./Prof./Mr/Dr/Miss/Herr/Frau/Mme/Monsieur/Señor/Señora) <name|{W}>",
    "(Mr./Mrs./Ms./Dr./Prof./Mr/Dr/Herr/Frau/Madame/Señor) <name|{W} ({W}/{W}/{W}-{W})>",
    "(Dear/Name:/Signed:/Sincerely,/Regards,/Attn:/Nom:/Nombre:/my name is) <name|{W} {W}>",
    "(Tel./Tel:/phone:/call/Fax/mobile/Telefon:/téléphone) <telephone|(###-####/0### #######)>",
    "(Tel./phone:/call/Fax:/mobile) <telephone|(##########/0## ### ####/### ### ####)>",
    "<telephone|(###-###-####/###.###.####/0# ## ## ## ##)>",
    "<telephone|(###) ###-####>",
    "<telephone|+# (###) ###-####>",
    "<telephone|+## (## #### ####/# ## ## ## ##/##########)>",
    "<mailbox|({w}/{w}.{w}/{w}.##/{w}##/{W}.{W}/{w}_{w})@({w}/{w}#.{w}/{w}-{w}).(com/org/fr)>",
    "<mailbox|({w}/{w}.{w}/{w}##) (at/[at]) {w} (dot/[dot]) (com/org/de)>",
    "<address|(#/##/###/####) ({W}/{W} {W}) (Street/Road/Avenue/Lane/Boulevard/Drive)>",
    "<address|(#/##/###) (rue/Calle/Avenida) {W}>",
    "(SSN/SSN:/{w}) <account|###-##-####>",
    "(IBAN/IBAN:/{w}) <account|(DE/ES/FR)(####################/######################)>",
    "(passport/Passport:) <account|(X########/AB#######/#########)>",
    '(token/api_key/apikey/secret/key/TOKEN)( = /=/: )"<secret|({hex}/{hex}/{key})>"',
    "(token/api_key/secret/key/Bearer)( = /=/: / )<secret|({hex}/{key}/sk_{key})>",
    "(password/Password/passwd)( = /=/: )<secret|({pass}/{pass}/{hex})>",
    "<secret|(AKIA{code}/ghp_{key})>",
)

# IP addresses and card numbers, which the regex detectors validate by octet range and check digit.
_REGEX_HANDLED_TEMPLATES = (
    "(################/#############/####-####-####-####/#### #### #### ####)",
    "(#/##/###).(#/##/###).(#/##/###).(#/##/###)",
)

# Hard negatives: text that resembles PII but is not.
_NEGATIVE_TEMPLATES = (
    *_REGEX_HANDLED_TEMPLATES,
    "(#/##/###/####/#####/######/########/##########/############)",
    "(#/##/###/####/######) (#/##/###/#####/#######) (#/##/###/#####) (#/###/####/######)",
    "(version/Version/v/CC BY-NC) (#/#.#/#.##.#)",
    "(####-##-##/##.##.####/##:##/####-####/$##.##/##%/#,###/###-###/(####))",
    "(commit/sha256/id/{w}/{W}) {hex}",
    "https://{w}.{w}.org/{w}/####",
    "({w}.{w}/www.{w}.com/{w}_{w}/{w}-{w}/{W}-{W}/{w}##/{U}-###/{U}{w}/@{w}/{w}{W})",
    "({W} {W}/{W} {W} {W}/{U} {W} {W} {W}/{U} {U} {U}/{W} {W}, {W} #.#)",
    "({W}. {W}. {W}. {W}. {W}. {W}./{W} {W} {W} {W} {W} {W}/{W}, {W}, {W}, {W}, {W}, {W})",
    "{w}.{w} {w}.{w} {w}.{w} {w}.{w} {w}.{w}",
    "{w} | ({w}/{W}/####/################) | {w}",
    "{w}($$$/&&&/***/%%%/@@@) ({w}/{W})($$$/&&&/***/%%%/@@@)",
    "(name/dear/signed/call/phone/key/token/secret/password/street/road/drive/miss/dot/rue) {w}",
    "(name/dear/signed/call/key/secret/road/drive/miss/regards)(./,) {W} {w}",
    "({w}/{W}) (at/At) ({w}/{W}/##/{w} at {w}/at {w})",
)

_LETTERS = string.ascii_lowercase * 3 + "éèñóäü"
_CODE_CHARS = string.ascii_uppercase + string.digits


def starter_examples(
    spark: SparkSession, n_lines: int = 2_500, seed: int = 0
) -> DataFrame:
    """Generate synthetic lines with PII and hard negatives, as ``text`` and labelled ``spans``."""
    rng = random.Random(seed)
    lines = pa.Table.from_pylist(
        [_parse_annotated_line(_generate_line(rng)) for _ in range(n_lines)]
    )
    return spark.createDataFrame(lines, SCHEMA)


def _generate_line(rng: random.Random) -> str:
    parts = ["{w}"] * rng.randint(0, 9) + rng.choices(
        ("{w},", "{w}. {W}"), k=rng.randint(0, 2)
    )
    parts += rng.choices(_PII_TEMPLATES, k=rng.randint(0, 1))
    rng.shuffle(parts)
    if rng.random() < 0.6:
        parts.insert(
            rng.randint(0, len(parts)),
            "{w} " + rng.choice(_NEGATIVE_TEMPLATES) + " {w}",
        )
    if rng.random() < 0.2:
        parts.insert(rng.randint(0, len(parts)), rng.choice(_REGEX_HANDLED_TEMPLATES))
    line = (
        rng.choice(("{W} ", "{W} ", "")) + " ".join(parts) + rng.choice((".", ".", ""))
    )

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: random_string(string.digits, 1, 1),
        "{w}": lambda: random_string(_LETTERS, 1, rng.choice((6, 10, 24))),
        "{W}": lambda: random_string(_LETTERS, 2, rng.choice((6, 10, 24))).capitalize(),
        "{U}": lambda: random_string(_LETTERS, 1, 12).upper(),
        "{hex}": lambda: random_string("0123456789abcdef", 20, 64),
        "{key}": lambda: random_string(
            string.ascii_letters + string.digits * 2, 16, 48
        ),
        "{code}": lambda: random_string(_CODE_CHARS, 0, 9)
        + random_string(string.digits, 1, 1)
        + random_string(_CODE_CHARS, 6, 12),
        "{pass}": lambda: random_string(string.ascii_letters, 4, 9)
        + random_string(string.digits, 1, 4),
    }
    choice_pattern = r"\(((?:[^()]|\(#+\))*/(?:[^()]|\(#+\))*)\)"
    line = re.sub(choice_pattern, lambda match: rng.choice(match[1].split("/")), line)
    line = re.sub(r"#|\{\w+\}", lambda match: generators[match[0]](), line)
    return (
        _repeat_random_word(line, rng)
        if "<" not in line and rng.random() < 0.3
        else line
    )


def _repeat_random_word(line: str, rng: random.Random) -> str:
    """Insert a repeated word, as seen in junk text, so the tagger learns not to label it."""
    words = line.split(" ")
    index = rng.randrange(len(words))
    repeated_word = rng.choice((words[index], words[index], "at", "At"))
    words[index:index] = [repeated_word] * rng.randint(2, 15)
    return " ".join(words)


def _parse_annotated_line(annotated_line: str) -> dict:
    text, *parts = re.split(r"<(\w+)\|([^>]*)>", annotated_line)
    spans = []
    for kind, value, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append({"kind": kind, "start": len(text), "end": len(text) + len(value)})
        text += value + trailing_text
    return {"text": text, "spans": spans}
