"""Secret scan: key-like strings in documents, with false positives removed by a random forest.

Every run of 16 or more key characters that holds a digit is a candidate, and
so is every value assigned to a telling name such as password or token, however
short and whatever signs it holds, the password in a URL, and what lies between
the lines that begin and end a key. Most are no secrets: identifiers, checksums,
file names, numbers, placeholders, code, public keys. Each candidate is
described by its length, its changes between kinds of characters, how much of
it dictionary words cover, whether it is part of a path, the prefix that a
service gives its tokens, and the words beside it; a random forest trained on
labelled findings decides.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{16,}={0,2}")
# The value is only looked at, so that a name inside it is found too.
ASSIGNED = re.compile(
    r"""(?:secret|token|passw|passphrase|pwd|key|credential)[\w\-]*["']?\]?[ \t]*(?::=|=>|[:=])[ \t]*"""
    r"""(?=(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+)))""",
    re.I,
)
DIGIT = re.compile(r"\d")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]+-----\s+(\S[^-]*?)\s*-----END ")
URL_PASSWORD = re.compile(r"[a-z][a-z0-9+.\-]*://[^\s:/@]*:([^\s/@]+)@", re.I)
# Prefixes by which public services mark their secret tokens.
SERVICE_PREFIX = re.compile(r"(?:ghp_|gho_|ghs_|github_pat_|glpat-|xox[abprs]-|AKIA|ASIA|AIza|sk_live_|rk_live_|SG\.|npm_|pypi-|hf_|dop_v1_|shpat_)")
LETTERS = re.compile(r"[A-Za-z]{4,}")
SECRET_WORD = re.compile(r"(secret|token|passw|pwd|api_?-?key|access_?-?key|private|credential|auth|bearer|key\W{1,6}$)", re.I)
HARMLESS_WORD = re.compile(r"(sha\d*|md5|digest|checksum|commit|hash|uuid|guid|id|ref|version|isbn|phone|etag|revision)\W*$", re.I)
BESIDE = 24
FEATURES = "length, entropy, digits, capitals, changes, words, path, assigned, quoted, secret word, harmless word, signs, brackets, service prefix, private key, url password"


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every candidate, in order; a run inside an assigned value without blanks is part of that value."""
    spans = {match.span(1) for pattern in (KEY_BLOCK, URL_PASSWORD) for match in pattern.finditer(text)}
    entire = list(spans)
    for match in ASSIGNED.finditer(text):
        start, end = match.span(match.lastindex)
        if match.lastindex == 3:  # without quotes, what follows the value may touch it
            if re.search(r"[?&][\w\-]*$", text[max(0, match.start() - BESIDE) : match.start()]):  # in the query of a URL
                end = start + len(text[start:end].partition("&")[0])
            end = start + len(text[start:end].rstrip(".,;"))
        if end > start:
            spans.add((start, end))
            if not re.search(r"\s", text[start:end]):
                entire.append((start, end))
    entire.sort()
    place = 0
    for match in CANDIDATE.finditer(text):
        if DIGIT.search(match[0]):
            while place < len(entire) and entire[place][1] <= match.start():
                place += 1
            if place == len(entire) or not (entire[place][0] <= match.start() and match.end() <= entire[place][1]):
                spans.add(match.span())
    yield from sorted(spans)


def describe(text: str, start: int, end: int, words: frozenset[str]) -> list[float]:
    """The values named in FEATURES for one candidate."""
    found, before, after = text[start:end], text[max(0, start - BESIDE) : start], text[end : end + 4]
    n = len(found)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in found]
    covered = sum(len(part) for part in LETTERS.findall(found) if part.lower() in words)
    return [
        float(min(n, 200)),
        -sum(found.count(c) / n * math.log2(found.count(c) / n) for c in set(found)),
        kinds.count("d") / n,
        kinds.count("u") / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        covered / n,
        float(found.count("/") > 1 or before[-1:] in ("/", ".", "@") or after[:1] in ("/", "@") or bool(re.match(r"\.\w", after))),
        float(bool(re.search(r"[:=]>?\s*[\"']?$", before))),
        float(before[-1:] in ("'", '"') and after[:1] in ("'", '"')),
        float(bool(SECRET_WORD.search(before))),
        float(bool(HARMLESS_WORD.search(before.rstrip(" :='\"")))),
        kinds.count("s") / n,
        float(bool(re.search(r"[(\[{<].*[)\]}>]|\*{3}|\.\.\.", found))),
        float(bool(SERVICE_PREFIX.match(found))),
        float(bool(re.search(r"PRIVATE KEY-----\s+$", before))),
        float(after[:1] == "@" and bool(re.search(r"://[^\s:/@]*:$", text[max(0, start - 80) : start]))),
    ]


def example_findings(words: list[str], n: int = 2000, seed: int = 7) -> list[tuple[str, int]]:
    """Made-up labelled findings to train on: (text around one candidate, 1 for a secret).

    Secrets are random keys and passwords assigned to telling names. The others
    are what scanners wrongly report: checksums, identifiers, paths, numbers,
    joined words, and words, placeholders or code assigned to telling names.
    """
    draw = random.Random(seed)
    hexes, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda letters, size: "".join(draw.choices(letters, k=size - 1)) + draw.choice("0123456789")
    word = lambda: draw.choice(words)
    signs = "!@$.#%&*?"
    passwords = [
        lambda: f"{word()}{draw.randrange(10000)}{draw.choice(['', word(), *signs])}",
        lambda: f"{word().capitalize()}{draw.choice(signs)}{draw.randrange(1000)}",
        lambda: "".join(draw.choices(mixed + signs, k=draw.randrange(7, 24))),
        lambda: "".join(draw.choices(mixed[:52], k=draw.randrange(10, 40))),
    ]
    body = lambda: "\n".join(key(mixed + "+/", 64) for _ in range(draw.randrange(3, 9)))
    block = lambda kind: f"-----BEGIN {kind}-----\n{body()}\n-----END {kind}-----"
    prefixes = ["ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "AKIA", "AIza", "sk_live_", "npm_", "hf_"]
    elsewhere = [
        lambda: f"{draw.choice(prefixes)}{key(mixed, draw.choice([16, 20, 24, 36]))}",
        lambda: f"{draw.choice(['xoxb-', 'xoxp-'])}{draw.randrange(10**10, 10**12)}-{draw.randrange(10**10, 10**12)}-{key(mixed, 24)}",
        lambda: block(draw.choice(["RSA PRIVATE KEY", "PRIVATE KEY", "EC PRIVATE KEY", "OPENSSH PRIVATE KEY"])),
        lambda: f"{draw.choice(['postgres', 'mysql', 'redis', 'https', 'mongodb+srv'])}://{word()}:{draw.choice(passwords)().translate({47: 95, 64: 95})}@{word()}.example.com/{word()}",
    ]
    names = ["token", "secret", "key", "api_key", "access_key", "password", "auth_token", "client_secret", "private_key", "db_password"]
    rows = []
    for i in range(n):
        quote, sign = draw.choice(["", '"', "'"]), draw.choice([" = ", "=", ": "])
        if i % 2:
            name = draw.choice(names)
            name = name.upper() if draw.random() < 0.3 else name
            value = key(draw.choice([hexes, hexes.upper(), mixed, mixed + "+/"]), draw.choice([20, 24, 32, 40, 40, 64]))
            value = draw.choice(passwords)() if draw.random() < 0.5 else value
            middle = draw.choice(elsewhere)() if draw.random() < 0.3 else f"{name}{sign}{quote}{value}{quote}"
        else:
            middle = draw.choice(
                [
                    lambda: f"{draw.choice(['sha1', 'md5', 'commit', 'checksum', 'etag'])}{sign}{quote}{key(hexes, 40)}{quote}",
                    lambda: "-".join(key(hexes, k) for k in (8, 4, 4, 4, 12)),
                    lambda: f"https://{word()}.example.com/{word()}/{key(hexes, 32)}/{word()}.html",
                    lambda: f"{word()}/{word()}_{word()}_{draw.randrange(99)}.{draw.choice(['txt', 'png', 'py'])}",
                    lambda: "".join(draw.choices("0123456789", k=draw.randrange(16, 20))),
                    lambda: f"{word()}-{word()}-{word()}-{word()}-{draw.randrange(2000, 2030)}",
                    lambda: f"id{sign}{quote}{key(mixed, 22)}{quote}",
                    lambda: block(draw.choice(["PUBLIC KEY", "CERTIFICATE", "RSA PUBLIC KEY"])),
                    lambda: f"https://{word()}:{draw.choice(['<' + word() + '>', '******', '${' + word().upper() + '}'])}@{word()}.example.com",
                    lambda: f"{draw.choice(prefixes)}{word()}_{word()}_{word()}_{draw.randrange(9)}",
                    lambda: f"{draw.choice(names)}{sign}{quote}{word()}{quote}",
                    lambda: f"{draw.choice(names)}{sign}{draw.choice(['None', 'null', 'true', '******', '...', '<' + word() + '>', '${' + word().upper() + '}'])}",
                    lambda: f"{draw.choice(names)}{sign}{word()}{draw.choice(['.', '_'])}{word()}({word()})",
                ]
            )()
        rows.append((f"{word()} {word()} {middle} {word()} {word()}", i % 2))
    return rows


def train_forest(spark: SparkSession, findings: list[tuple[str, int]], words: frozenset[str]) -> RandomForestClassificationModel:
    """Fit the forest on labelled findings; every candidate of a text carries its label."""
    rows = [(describe(text, *span, words), float(label)) for text, label in findings for span in candidates(text)]
    table = spark.createDataFrame(rows, "features array<double>, label double").withColumn("features", array_to_vector("features"))
    return RandomForestClassifier(numTrees=30, maxDepth=7, seed=1).fit(table.coalesce(1))


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel, words: frozenset[str]) -> DataFrame:
    """(doc_id, start, length, secret_sha256, probability): one row for each finding the forest calls a secret.

    ``start`` counts characters from 0. The secret itself is not repeated, only
    its digest. Null and empty texts have no findings; repeated rows each give
    theirs; other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                rows += [(row, a, b - a, text[a:b], describe(text, a, b, known.value)) for a, b in candidates(text)]
            if rows:
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *map(pa.array, columns)], names=["doc_id", "start", "length", "found", "features"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, start long, length long, found string, features array<double>")
    judged = forest.transform(found.withColumn("features", array_to_vector("features")))
    return judged.where("prediction = 1").select(
        "doc_id", "start", "length", F.sha2("found", 256).alias("secret_sha256"), vector_to_array("probability")[1].alias("probability")
    )
