"""Personal data in texts: fixed patterns, and further spans learnt by weak supervision.

E-mail and IP addresses, card and phone numbers follow fixed patterns.  Credentials and
account numbers do not; their candidates are judged by labelers that each see one side of
them: the form of the value, word lists for what stands before it, and the wording around it.
A labeler votes for, against or not at all.  Expectation-maximisation over all votes of the
corpus estimates how reliable each labeler is, without labelled data, and a logistic
classifier over the candidate's features is trained on the resulting probabilities.

Votes and features have few values, so Spark only counts their combinations: the model is
fitted on counts of all candidates, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.words import slices

#: An e-mail address is a run of these characters, an @ and a domain.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts only where a run of digits does, as a later start in the run cannot match either.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
#: Kinds that the classifier adds.
LEARNT = ("account", "secret")

#: A named value, as in password=x, or token: "x".
ASSIGNED = re.compile(r"""([A-Za-z][A-Za-z_-]{1,30})["']?[ ]{0,2}[=:][ ]{0,2}["']?([A-Za-z0-9+/_.~-]{6,})""")
#: A run of digits in usual groups, such as an account or social security number.
NUMBER = re.compile(r"(?<![0-9A-Za-z.+-])[0-9]{2,19}(?:-[0-9]{2,12}){0,4}(?![0-9A-Za-z]|[.-][0-9])")

#: Names of values that are credentials.
SECRET_NAMES = {
    "apikey", "api_key", "auth", "credential", "credentials", "key", "passphrase", "passwd", "password", "passwort", "pin", "pwd",
    "secret", "secret_key", "access_key", "private_key", "token", "access_token", "contraseña", "clave",
}
#: Words beside account and identity numbers.
NUMBER_CUES = re.compile(r"\b(account|acct|iban|card|visa|ssn|social security|passport|konto|karte|cuenta|tarjeta|compte|carte)\b", re.I)
#: Words of texts about software, where named values are settings or examples.
NEUTRAL_CUES = re.compile(r"\b(example|default|sample|version|page|isbn|issn|http|https)\b", re.I)
AROUND = 40
#: How often a labeler is taken to be right before its votes are compared with others.
TRUSTED = 0.85
#: Pull of the classifier's weights towards zero, in candidates.
PULL = 0.1


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    votes: str
    features: str


class SpanModel(NamedTuple):
    """Weights of the features for each learnt kind, the constant first."""

    weights: dict[str, np.ndarray]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def email_spans(text: str) -> list[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their @ so that long runs of letters cost one look."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return spans


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost spans of the fixed patterns, by kind and start; a match that fails its check is
    dropped without looking inside it."""
    digits_of = lambda m: re.sub("[^0-9]", "", m.group())
    spans = [("email", *span) for span in email_spans(text)]
    if re.search("[0-9]", text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m.group().split("."))]
        spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := digits_of(m)) <= 19 and luhn(d)]
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m)) <= 15]
    return spans


def vote(yes: bool, no: bool) -> str:
    return "+" if yes else "-" if no else "0"


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[Candidate]:
    """Spans that may be credentials or account numbers and do not overlap ``taken`` ones."""
    found = []
    busy = np.zeros(len(text), dtype=bool) if taken else None
    for _, a, b in taken:
        busy[a:b] = True
    free = lambda a, b: busy is None or not busy[a:b].any()
    flags = lambda *values: "".join("1" if v else "0" for v in values)
    if "=" in text or ":" in text:
        for m in ASSIGNED.finditer(text):
            name, value = m[1].lower(), m[2]
            if not free(*m.span(2)):
                continue
            digit, letter = bool(re.search("[0-9]", value)), bool(re.search("[A-Za-z]", value))
            around = text[max(0, m.start() - AROUND):m.start()] + " " + text[m.end():m.end() + AROUND]
            listed = name in SECRET_NAMES or any(p in SECRET_NAMES for p in re.split("[_-]", name))
            votes = (
                vote(digit and letter and len(value) >= 8, not digit)
                + vote(listed, not listed)
                + vote("=" in text[m.end(1):m.start(2)], bool(NEUTRAL_CUES.search(around)))
            )
            hexadecimal = not re.search("[^0-9a-fA-F]", value)
            found.append(Candidate("secret", *m.span(2), votes, flags(digit, letter, listed, hexadecimal, len(value) >= 12, "." in value)))
    if re.search("[0-9]{2}", text):
        if found:
            busy = np.zeros(len(text), dtype=bool) if busy is None else busy
            for c in found:
                busy[c.start:c.end] = True
        for m in NUMBER.finditer(text):
            digits = m.group().replace("-", "")
            if len(digits) < 8 or not free(*m.span()):
                continue
            around = text[max(0, m.start() - AROUND):m.end() + AROUND]
            checked = 13 <= len(digits) <= 19 and luhn(digits)
            social = bool(re.fullmatch("[0-9]{3}-[0-9]{2}-[0-9]{4}", m.group()))
            cue = bool(NUMBER_CUES.search(around))
            issued = digits[0] in "3456" and len(digits) >= 13
            votes = (
                vote(checked or social, not checked and not social) + vote(issued, not issued and not social)
                + vote(cue, bool(NEUTRAL_CUES.search(around)))
            )
            found.append(Candidate("account", *m.span(), votes, flags(checked, social, cue, issued, "-" in m.group())))
    return found


def labeler_consensus(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a candidate with each combination of votes is personal data.

    Expectation-maximisation with the rate of votes in favour for each labeler and class,
    started from the majority.  Few labelers vote on some kinds, too few to tell from the
    votes alone which of them is right, so each is first taken to be right ``TRUSTED`` of the
    time, with the weight of a fifth of all candidates.
    """
    signs = np.array([[{"+": 1, "-": -1, "0": 0}[c] for c in v] for v in votes])
    truth = 1 / (1 + np.exp(-2.0 * signs.sum(axis=1)))
    for _ in range(rounds):
        share = ((truth * counts).sum() + 1) / (counts.sum() + 2)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for column in signs.T:
            prior = 1 + counts.sum() / 5
            rate = lambda weight, first: ((weight * counts)[column > 0].sum() + prior * first) / (
                (weight * counts)[column != 0].sum() + prior)
            yes, no = rate(truth, TRUSTED), rate(1 - truth, 1 - TRUSTED)
            odds += np.where(column > 0, np.log(yes / no), 0) + np.where(column < 0, np.log((1 - yes) / (1 - no)), 0)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def train_classifier(features: list[str], target: np.ndarray, counts: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression on 0/1 features with probabilities as target, by Newton steps."""
    x = np.array([[1.0, *map(float, f)] for f in features])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (target - p)) - PULL * w
        bend = (x * (counts * p * (1 - p))[:, None]).T @ x + PULL * np.eye(len(w))
        w = w + np.linalg.solve(bend, slope)
    return w


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Estimate labelers and train the classifier on every candidate in ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [c for t in (v.as_py() for v in batch.column("text")) if t for c in candidates(t, pattern_spans(t))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([getattr(c, n) for c in seen], pa.string()) for n in ("kind", "votes", "features")], ["kind", "votes", "features"]
            )

    table = (
        docs.select("text").mapInArrow(run, "kind string, votes string, features string")
        .groupBy("kind", "votes", "features").count().toPandas().sort_values(["kind", "votes", "features"])
    )
    weights = {}
    for kind, rows in table.groupby("kind"):
        counts = rows["count"].to_numpy(dtype=float)
        weights[kind] = train_classifier(list(rows["features"]), labeler_consensus(list(rows["votes"]), counts), counts)
    return SpanModel(weights)


def personal_spans(text: str | None, model: SpanModel) -> tuple[list, list]:
    """Spans of the fixed patterns, and those that the classifier adds."""
    if not text:
        return [], []
    base = pattern_spans(text)
    likely = lambda c: c.kind in model.weights and model.weights[c.kind] @ np.array([1.0, *map(float, c.features)]) > 0
    more = [(c.kind, c.start, c.end) for c in candidates(text, base) if likely(c)]
    return base, sorted(more)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace ``text`` by what was found in it; other columns stay.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count spans of the fixed patterns and
    ``base_sha256`` identifies them.  ``spans`` lists all spans as ``kind:start:end`` in code
    points, comma-joined: the fixed kinds in this order, then accounts and secrets, each by
    start.  A null text has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != "text"]
    added = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        for batch in batches:
            found = [personal_spans(t.as_py(), sent.value) for t in batch.column("text")]
            columns = [pa.array([sum(k == kind for k, _, _ in base) for base, _ in found], pa.int64()) for kind in KINDS]
            columns.append(pa.array([hashlib.sha256(shown(base).encode()).hexdigest() for base, _ in found], pa.string()))
            columns.append(pa.array([shown(base + more) for base, more in found], pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *columns], [*rest, *added])

    kinds = "".join(f"`{n}` {t}, " for n, t in docs.dtypes if n != "text")
    return docs.mapInArrow(run, f"{kinds}n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def masked(text: str | None, model: SpanModel) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    base, more = personal_spans(text, model)
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in base + more):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Mask personal data in ``text``; every other column and every row stays."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pa.array([masked(t.as_py(), sent.value) for t in part.column("text")], pa.string())
                yield part.set_column(part.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_personal_data(docs, fit_span_model(docs))
