"""Find e-mail addresses, IP addresses, card numbers and phone numbers.

Exact patterns give the base spans. A linear-chain conditional random field adds
spans that the patterns miss, such as phone numbers without a country code or card
numbers with unusual separators. It sees only the shapes of words (which characters
are letters, capitals, digits or marks), so it works alike in every language, and it
is trained from a small labelled table. Its card numbers must pass the same checksum
and its phone and IP numbers the same bounds as the base ones; what overlaps a base
span is dropped.

Positions count code points, and a span's end lies behind its last character. Null and
empty texts hold nothing. Rows that repeat get equal results.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from txnwatch.llm.label_field import LabelField

KINDS = ["email", "ip", "card", "phone"]
#: Sentences made up for the training; a label names the kind of the words in brackets.
LABELLED = """
write to email[jo.smith @ example.org] today|or ask email[info(at)example.net] about it.
mail email[anna_b@example.com] or email[t.k@mail.example.org], please|my address is email[x.y(at)mail3.example.com]
the email[anna.23@mail7.example.com], a reply|email[k.li99@mx2.example.net] wrote. Then|ask email[office@example.org].
call phone[(212) 555-0143] before noon.|phone phone[212-555-0143] or phone[212.555.0199]|her number: phone[+1 (377) 555-0271]
reach us under phone[+49 30 5550 1234] or phone[0049 30 5550123]|Tel. phone[(030) 555 0123], Fax phone[(030) 555 0124]
the phone[+44 20 7946 0958] line is busy|text phone[555-013-4477] for help
from ip[192.168.0.14] to ip[10.0.0.7] again|host ip[172.16.254.1:8080] answered, ip[203.0.113.9] did not
ping ip[198.51.100.23].|the server at ip[203.0.113.77] is down
card card[4111 1111 1111 1111] was charged|paid with card[5500-0000-0000-0004], thanks
number card[4111.1111.1111.1111] expired|use card[4111/1111/1111/1111] instead|it was card[4012888888881881]
on 2024-05-17 at 10:45 we met|version 2.10.3 came after 2.9 and 1.0.12|it cost 1,250.00 in 2019, not 980.50
from 1914 to 1918 about 20,000,000 people|see pages 112-118 and 240 of volume 3|order 5567231 has 14 items
The sum of 3 and 4 is 7. The rest (about 12 percent) is lost.|In 1999, the firm had 1200 workers; by 2004 only 300.
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" in the file|id 7f3a99c0 and key 00ff-12ab
Name | Year | Sum | 1990 | 12.5 | 44|the*** of%%% and&&& to$$$ in### was!! | and | or
He said that it was not so. And then, they left the old house.|A LINE IN CAPITALS, AND ONE MORE LINE.
Der Mann ging nach Hause; es war kalt.|la casa de la playa está cerca del mar.|Version 4.1.2.8 of 2021
follow @someone or #topic on the site|a @ b is not one, nor is 5 @ 3.00 each|http://example.org/a/b?c=1 and www.example.com
"""
_CLASSES = bytes(
    65 if 65 <= c < 91 else 48 if 48 <= c < 58 else 97 if c >= 128 or 97 <= c < 123 else c for c in range(256)
)
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_LOOSE_EMAIL = re.compile(r"[^\s@]+ ?(@|\(at\)) ?[^\s@]+\.[^\s@]+")


def passes(kind: str, text: str) -> bool:
    """Whether a match has the numbers that its kind asks for."""
    digits = [int(c) for c in text if "0" <= c <= "9"]
    if kind == "ip":
        parts = re.findall("[0-9]+", text)[:4]
        return len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in parts)
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
    if kind == "email":
        return _LOOSE_EMAIL.fullmatch(text) is not None
    return 9 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns' spans as (start, index of the kind, end), leftmost first and without overlap per kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, done))
        at = text.find("@", done)
    if _DIGIT.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if passes(KINDS[kind], m[0])]
    return sorted(found)


def shape_features(shape: bytes) -> list[str]:
    """What the field sees of a word: its shape with runs shortened, marks, and how many digits."""
    short = re.sub(rb"([aA0])\1+", rb"\1", shape).decode()
    digits, letters = shape.count(b"0"), shape.count(b"a") + shape.count(b"A")
    if not digits and "@" not in short and "(a)" not in short:
        return ["word" if letters else f"marks {short[:3]}"]
    marks = "".join(sorted(set(short) - set("aA0")))
    return [
        f"shape {short[:12]}",
        f"marks {marks}",
        f"digits {min(digits, 20) if not letters else -1}",
        f"letters {letters > 0} digits {digits > 0} at {'@' in short or '(a)' in short}",
        f"dots {min(short.count('.'), 4)} digits {digits > 0}",
        f"starts {short[:1] if digits else ''}",
    ]


class SpanTagger:
    """The trained field with a table of scores per word shape.

    A token's score is the sum of what its own shape, the one before and the one
    after say about its label.
    """

    def __init__(self, labelled: list[tuple[str, list[int]]]):
        shaped = [([w.encode().translate(_CLASSES) for w in text.split()], labels) for text, labels in labelled]
        names = sorted({name for words, _ in shaped for word in words for name in shape_features(word)})
        self.columns = {name: i for i, name in enumerate(names)}
        rows = [np.stack([self._row(word) for word in words]) for words, _ in shaped]
        blank = np.zeros((1, len(names)))
        around = [np.hstack([r, np.vstack([blank, r[:-1]]), np.vstack([r[1:], blank])]) for r in rows]
        self.field = LabelField.fit(around, [np.array(labels) for _, labels in labelled], len(KINDS) + 1)
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, 3, len(KINDS) + 1), np.float32)

    def _row(self, shape: bytes) -> np.ndarray:
        row = np.zeros(len(self.columns))
        row[[self.columns[name] for name in shape_features(shape) if name in self.columns]] = 1
        return row

    def _ids(self, shapes: list[bytes]) -> np.ndarray:
        """Row of each shape in ``scores``; new shapes get one, and a table grown too long starts anew."""
        if len(self.known) > 200_000:
            self.known, self.scores = {}, self.scores[:0]
        new = [shape for shape in dict.fromkeys(shapes) if shape not in self.known]
        if new:
            self.known.update({shape: len(self.known) + i for i, shape in enumerate(new)})
            weights = self.field.weights.reshape(3, len(self.columns), -1)
            columns = [[self.columns[n] for n in shape_features(shape) if n in self.columns] for shape in new]
            more = np.stack([weights[:, own].sum(1) for own in columns]).astype(np.float32)
            self.scores = np.concatenate([self.scores, more])
        return np.fromiter(map(self.known.__getitem__, shapes), np.int64, len(shapes))

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Tagged spans of each text, as ``base_spans`` gives them; lines are tagged one by one."""
        data = [text.encode() for text in texts]
        lines = [(i, line) for i, text in enumerate(data) for line in text.translate(_CLASSES).split(b"\n")]
        words = [line.split() for _, line in lines]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        shapes = [shape for line in words for shape in line]
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        if not shapes:
            return found
        ids = self._ids(shapes)
        scores = self.scores[ids, 0]
        first = np.zeros(len(ids) + 1, bool)
        first[np.cumsum(lengths)] = first[0] = True
        inner = np.flatnonzero(~first[:-1])
        scores[inner] += self.scores[ids[inner - 1], 1]
        scores[inner - 1] += self.scores[ids[inner], 2]
        labels = self.field.decode(scores, lengths)
        starts = np.cumsum(lengths) - lengths
        tagged = np.unique(np.searchsorted(starts, np.flatnonzero(labels), side="right") - 1)
        of_text = np.fromiter((i for i, _ in lines), np.int64, len(lines))
        text = -1
        for line in tagged:
            if of_text[line] != text:
                text = int(of_text[line])
                before, plain = np.searchsorted(of_text, text), texts[text].split("\n")
                offsets = [0, *itertools.accumulate(len(own) + 1 for own in plain)]
            own_line, offset = plain[line - before], offsets[line - before]
            own = labels[starts[line] : starts[line] + lengths[line]]
            places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", own_line)]
            at = 0
            while at < len(own):
                end = at + 1
                while end < len(own) and own[end] == own[at]:
                    end += 1
                if own[at]:
                    low, high = places[at][0], places[end - 1][1]
                    found[text].append(_trimmed(own_line[low:high], offset + low, int(own[at]) - 1))
                at = end
        return found


def _trimmed(text: str, start: int, kind: int) -> tuple[int, int, int]:
    """The span of ``text``, which begins at ``start``, without quotes and closing marks around it."""
    start += len(text) - len(text.lstrip("\"'<["))
    return start, kind, start + len(text.strip("\"'<[").rstrip(".,;:!?>]\"'"))


def apart(spans: list[tuple[int, int, int]], base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that share no character with any of ``base``, which is sorted."""
    starts = [start for start, _, _ in base]
    reached = [0, *itertools.accumulate((end for _, _, end in base), max)]
    return [span for span in spans if reached[bisect.bisect_left(starts, span[2])] <= span[0]]


def read_labelled(lines: str) -> list[tuple[str, list[int]]]:
    """Sentences and a label per word (0 for none) from text like ``call phone[555 0143] now``."""
    table = []
    for sentence in filter(None, re.split(r"[|\n](?! )", lines.strip())):
        words, labels = [], []
        for part in re.finditer(r"(email|ip|card|phone)\[([^\]]*)\](\S*)|(\S+)", sentence):
            own = (part[2] + part[3]).split() if part[1] else [part[4]]
            words += own
            labels += [KINDS.index(part[1]) + 1 if part[1] else 0] * len(own)
        table.append((" ".join(words), labels))
    return table


def find_personal_data(docs: DataFrame, tagger: SpanTagger, batch: int = 256) -> DataFrame:
    """``docs`` with the struct ``personal_data``: counts per kind, a checksum of the base spans, all spans.

    A column of that name is replaced. The tagger, under 1 MB, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    counts = [StructField(f"n_{kind}", LongType()) for kind in KINDS]
    kind = StructType([*counts, StructField("base_sha256", StringType()), StructField("spans", StringType())])

    @F.pandas_udf(kind)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for at in range(0, len(texts), batch):
            own = [text or "" for text in texts.iloc[at : at + batch]]
            for text, tagged in zip(own, shared.value.spans(own), strict=True):
                base = base_spans(text)
                extra = [span for span in apart(tagged, base) if passes(KINDS[span[1]], text[span[0] : span[2]])]
                n = [sum(k == i for _, k, _ in base) for i in range(len(KINDS))]
                digest = hashlib.sha256(span_list(base).encode()).hexdigest()
                rows.append((*n, digest, span_list(sorted(base + extra))))
        return pd.DataFrame(rows, columns=kind.names)

    return docs.withColumn("personal_data", found("text"))


def span_list(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many items of each kind it holds, a checksum of their places, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_personal_data(docs, SpanTagger(read_labelled(LABELLED))).select("doc_id", "personal_data.*")
