"""Secret scan: rules find well-known forms, a convolutional network finds further ones.

The rules report assignments to a password-like name, access keys and long hexadecimal
strings. Every other string that looks like a token (six characters or more without spaces,
with a digit or a capital inside) is a candidate for the network, which sees it with its
surroundings; a long one is seen in overlapping pieces. The network learns from labelled
findings: by default from the rules' own findings and from made-up secrets and harmless
strings of many forms, in surroundings taken from the documents. Half of them lack the text before, so that the network must recognise a secret
by its own form too. Its threshold keeps a wanted recall on held-out findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchweave.llm.made_strings import HARMLESS, SECRETS, made_strings
from pitchweave.llm.secret_net import AFTER, BEFORE, HEAD, LENGTH, TAIL, SecretNet, train, window
from pitchweave.llm.store import saved
from pitchweave.llm.text import small_batches

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
MIXED = re.compile(r"[0-9]|[a-z][A-Z]")
SEEN = HEAD + TAIL  # characters of a candidate that the network sees at once

# Labelled findings the network is fitted on at most, made-up strings besides, and the share of secrets it must find.
MAX_EXAMPLES = 20_000
MADE_UP = 12_000
RECALL = 0.99


def rule_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of each finding of the rules, in code points."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), kind, m.end(), m.start()) for kind, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text)]
    return sorted(found)


def other_candidates(text: str, taken: list[tuple[int, int, int, int]]) -> list[tuple[int, int]]:
    """Token-like strings that don't touch a finding of the rules; those too long to be seen at once in pieces."""
    out, k = [], 0
    reach = 0  # end of the findings that begin before the candidate's end
    for m in CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach, k = max(reach, taken[k][2]), k + 1
        if m.start() >= reach and MIXED.search(m[0]):
            starts = range(m.start(), max(m.start() + 1, m.end() - TAIL), HEAD)
            out += [(a, min(a + SEEN, m.end())) for a in starts]
    return out


def _found(texts: pa.Array) -> pa.RecordBatch:
    """Kinds, starts, ends and windows of the rules' findings and all candidates of each text."""
    kinds, starts, ends, seen = [], [], [], []
    for text in texts.to_pylist():
        text = text or ""
        rules = rule_spans(text)
        others = other_candidates(text, rules)
        kinds.append([r[1] for r in rules] + [3] * len(others))
        starts.append([r[0] for r in rules] + [o[0] for o in others])
        ends.append([r[2] for r in rules] + [o[1] for o in others])
        seen.append(b"".join([window(text, r[3], r[2]) for r in rules] + [window(text, *o) for o in others]))
    lists = [pa.array(x, pa.list_(pa.int32())) for x in (kinds, starts, ends)]
    return pa.RecordBatch.from_arrays([*lists, pa.array(seen, pa.binary())], names=["kinds", "starts", "ends", "windows"])


def scan(docs: DataFrame) -> DataFrame:
    """A saved table with the rules' findings and all candidates of each row's ``text``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = _found(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], names=["doc_id", *found.schema.names])

    schema = "doc_id long, kinds array<int>, starts array<int>, ends array<int>, windows binary"
    return saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema), "secrets")


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = batch.column("kinds")
        seen = b"".join(batch.column("windows").to_pylist())
        secret = pa.array(kinds.flatten().to_numpy(zero_copy_only=False) < 3)
        cut = [seen[i : i + LENGTH] for i in range(0, len(seen), LENGTH)]
        yield pa.RecordBatch.from_arrays([pa.array(cut, pa.binary()), secret], names=["seen", "secret"])


def labelled_findings(found: DataFrame) -> DataFrame:
    """``seen`` (a candidate's window) and ``secret`` for every candidate that the scan met."""
    return found.mapInArrow(_examples, "seen binary, secret boolean")


def made_examples(surroundings: np.ndarray, count: int, *, forms=SECRETS, seed: int = 1) -> np.ndarray:
    """Windows of ``count`` made-up strings, with text around them from the windows in ``surroundings``."""
    made = made_strings(forms, count, seed)
    x = np.zeros((count, LENGTH), np.uint8)
    around = np.random.default_rng(seed).integers(len(surroundings), size=count) if len(surroundings) else None
    for k, (before, text, after) in enumerate(made):
        x[k] = np.frombuffer(window(before + text + after, len(before), len(before) + len(text)), np.uint8)
        if around is not None:
            real, b, a = surroundings[around[k]], min(len(before), BEFORE), min(len(after), AFTER)
            x[k, : BEFORE - b] = real[b:BEFORE]
            x[k, LENGTH - AFTER + a :] = real[LENGTH - AFTER : LENGTH - a]
    return x


def fit(findings: DataFrame, *, max_examples: int = MAX_EXAMPLES, made_up: int = 0, recall: float = RECALL) -> SecretNet | None:
    """Train on at most ``max_examples`` distinct findings, half of each label, picked by hash.

    With ``made_up``, so many made-up strings are added, half of them secrets. The findings
    that are not labelled as secrets then lend their surroundings only, as some may be
    secrets that nobody has labelled. None with fewer than 20 secrets or 20 other strings.
    """
    findings = findings.distinct()
    picked = [
        findings.where(F.col("secret") == label).orderBy(F.xxhash64("seen"), "seen").limit(max_examples // 2).collect()
        for label in (True, False)
    ]
    secret, other = (np.frombuffer(b"".join(r["seen"] for r in part), np.uint8).reshape(-1, LENGTH) for part in picked)
    if made_up:
        around = np.concatenate([secret, other])
        secret = np.concatenate([secret, made_examples(around, made_up // 2)])
        other = made_examples(around, made_up // 2, forms=HARMLESS, seed=2)
    if min(len(secret), len(other)) < 20:
        return None
    return train(np.concatenate([secret, other]), np.repeat([True, False], [len(secret), len(other)]), recall=recall)


def _judged(found: pa.RecordBatch, net: SecretNet | None) -> list[list[tuple]]:
    """Per text the (start, kind, end, score) of its secrets, in that order."""
    kinds = found.column("kinds").flatten().to_numpy(zero_copy_only=False)
    scores = np.ones(len(kinds))
    if net is not None:
        seen = b"".join(found.column("windows").to_pylist())
        scores[kinds == 3] = net.scores(np.frombuffer(seen, np.uint8).reshape(-1, LENGTH)[kinds == 3])
    keep = (kinds < 3) | (net is not None and scores >= net.threshold)
    out, at = [], 0
    for starts, kinds, ends in zip(*(found.column(c).to_pylist() for c in ("starts", "kinds", "ends")), strict=True):
        here = slice(at, at := at + len(starts))
        rows = zip(starts, kinds, ends, scores[here].tolist(), keep[here].tolist(), strict=True)
        spans: list[tuple] = [r[:4] for r in rows if r[4]]
        learned: list[tuple] = []
        for a, kind, b, score in sorted(r for r in spans if r[1] == 3):
            if learned and a < learned[-1][2]:  # pieces of one long candidate
                a, score = learned[-1][0], max(score, learned.pop()[3])
            learned.append((a, kind, b, score))
        out.append(sorted([r for r in spans if r[1] < 3] + learned))
    return out


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every row's ``doc_id`` with the kind, start, end and score of each secret in ``text``.

    ``secrets`` is an array of structs ordered by start, then kind; offsets count code
    points and the end is exclusive. The rules' findings have score 1. ``findings``, with
    columns ``seen`` and ``secret``, replaces the default labels. A null text counts as
    empty and has no secrets; repeated rows stay; other columns are not used.
    """
    found = scan(docs)
    net = fit(labelled_findings(found), made_up=MADE_UP) if findings is None else fit(findings)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "score": s} for a, k, b, s in spans] for spans in _judged(batch, net)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "secrets"])

    return found.mapInArrow(judge, "doc_id long, secrets array<struct<kind:string,start:int,end:int,score:double>>")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each stretch of text that secrets cover replaced by ``mark``.

    Columns, rows and their other values stay as they are; a null text stays null.
    """
    net = fit(labelled_findings(scan(docs)), made_up=MADE_UP)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            for k, spans in enumerate(_judged(_found(batch.column("text")), net)):
                parts, at = [], 0
                for start, _, end, _ in spans:
                    if start >= at:
                        parts += [texts[k][at:start], mark]
                    at = max(at, end)
                if spans:
                    texts[k] = "".join([*parts, texts[k][at:]])
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)


def spans_text(kinds: tuple[str, ...] | None = None) -> Column:
    """The ``secrets`` column as ``kind:start:end``, comma-joined; only of ``kinds``, if given."""
    found = F.col("secrets")
    if kinds:
        found = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
