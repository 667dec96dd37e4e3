"""Find and redact credentials in text.

Three fixed patterns catch assigned passwords and tokens, cloud access keys and
long hexadecimal strings.  Other strings in a sensitive context are judged by
novelty: the bytes by which a string lengthens the zstandard compression of the
text around it, when the compressor is primed with a dictionary of ordinary
identifiers.  Other such strings are taken out of that text first, so that keys
which stand together do not make each other look ordinary, and the bytes are compared
with those of random strings of the same kinds of characters.  Names, paths and
repeated words cost clearly less; keys do not.  The
body of a private key needs no such test, as its header says what it is.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from random import Random

import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from ledger_analytics.llm.common import id_and_text, map_rows

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Words that announce a credential: a long string that starts up to REACH characters later in the line.
CONTEXT = re.compile(
    r"secret|token|passw|api.?key|access.?key|private.?key|credential|authorization|bearer|signature", re.I | re.A)
REACH = 40
CONTEXT_WORDS = ASSIGN_WORDS + ("key", "credential", "authorization", "bearer", "signature")
# URLs write +, / and = as escapes.  An equals sign belongs to a string only as padding at its end.
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]|%2[BbFf]){16,}+(?:(?:=|%3[Dd]){1,2}(?![A-Za-z0-9+/_=-]))?")
# The body of a private key after its header, also in source code with escaped or quoted line ends.  Its
# lines may follow fields such as Proc-Type; only the last ones, before the footer, may be short.
BREAK = r"""(?>(?:\\+[nr]|\+\s|[\s"'>#*|;,])*)"""
LINE = "[A-Za-z0-9+/=]"
PRIVATE_KEY = re.compile(
    rf"PRIVATE KEY(?: BLOCK)? ?-{{4,}}{BREAK}(?:[A-Z][A-Za-z-]+: [^\n\\]*+{BREAK})*+"
    rf"({LINE}{{16,}}+(?:{BREAK}{LINE}{{16,}}+)*+(?:(?:{BREAK}{LINE}++){{1,2}}(?={BREAK}-{{4,}}))?)")

# Ordinary names of code and configuration that prime the compressor.
IDENTIFIERS = """
public static void main string return import from class def self function const let var null true false
application/json content-type content-length user-agent http https www example localhost index html
username password passwd secret token access_token refresh_token api_key apikey client_id client_secret
authorization bearer basic credential private_key public_key access_key secret_access_key signature session
get_value set_value configuration environment production development database connection_string
user account customer address line number name value type status order item list group role policy permission
application server client service host proxy gateway controller listener database storage network system cluster
internal external local global default primary shared config settings options manager provider factory handler
version release checksum artifact container registry namespace deployment certificate ingress kubernetes docker
directory share path file folder project variable very long short first last start end time date 2023-01-01T00-00-00
2024-12-31 2025-10-01 127.0.0.1:8080 v1 v2 sha256 md5 utf-8 linux windows github google amazon aws azure cloud
created_at updated_at customer_id document_id request_id response_code description attributes properties
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000000000000000 xxxxxxxxxxxxxxxxxxxx
"""
LEVEL = 19
SURROUNDING = 512
# Novelty from which a string is a secret; a random one has 1 on average.
MIN_NOVELTY = 0.85
# Random strings that a candidate is compared with.
CONTROLS = 4
SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns as (kind, start, end) in code points."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def typical_letters() -> str:
    """Letters at the frequencies that they have in IDENTIFIERS, in random order.

    The compressor learns from them which letters are common in names, so that unknown
    words cost less than random strings even where there is little text around.
    """
    return "".join(Random(0).choices(IDENTIFIERS, k=2 * SURROUNDING))


def random_strings(value: str) -> list[bytes]:
    """CONTROLS strings of the length of ``value``, drawn from the kinds of characters in it."""
    kinds = ("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789")
    alphabet = "".join(kind for kind in kinds if set(kind) & set(value)) + "".join(sorted(set(value) & set("+/=_%-")))
    return ["".join(Random(f"{number} {len(value)} {alphabet}").choices(alphabet, k=len(value))).encode()
            for number in range(CONTROLS)]


def novelty(compressor: zstandard.ZstdCompressor, around: str, value: str) -> float:
    """Marginal compressed bytes of ``value`` after ``around``, as a share of what random strings add."""
    plain = len(compressor.compress(around.encode()))

    def added(content: bytes) -> int:
        return len(compressor.compress(around.encode() + content)) - plain

    return CONTROLS * added(value.encode()) / max(1, sum(map(added, random_strings(value))))


def surroundings(text: str, spans: list[tuple[int, int]], start: int, end: int) -> str:
    """Up to SURROUNDING characters on either side of text[start:end], without the ordered ``spans``."""
    before, after, left, right = [], [], SURROUNDING, SURROUNDING
    at = bisect_left(spans, (start, end))
    for number in range(at - 1, -2, -1):
        edge = spans[number][1] if number >= 0 else 0
        if edge < start:
            before.append(text[max(edge, start - left):start])
            left -= len(before[-1])
        if left <= 0 or number < 0:
            break
        start = min(start, spans[number][0])
    for number in range(at + 1, len(spans) + 1):
        edge = spans[number][0] if number < len(spans) else len(text)
        if edge > end:
            after.append(text[end:min(edge, end + right)])
            right -= len(after[-1])
        if right <= 0 or number == len(spans):
            break
        end = max(end, spans[number][1])
    return "".join(before[::-1] + after) + "\n"


def announced(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every long string that a context word announces.

    A string that follows another by a dot, as in a signed web token, shares its context.
    """
    words = [m.end() for m in CONTEXT.finditer(text)]
    at, last = 0, -1
    for m in LONG.finditer(text, words[0]) if words else ():
        start, end = m.span()
        while at + 1 < len(words) and words[at + 1] <= start:
            at += 1
        if (start - words[at] <= REACH and "\n" not in text[words[at]:start]) or (start == last + 1 and text[last] == "."):
            yield start, end
            last = end


def span_finder():
    """A function giving all spans of a text, by start and then kind."""
    primed = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(
        IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    letters = typical_letters()

    def find(text: str) -> list[tuple[str, int, int]]:
        found = base_spans(text)
        lower = text.lower()
        if any(word in lower for word in CONTEXT_WORDS):
            found += [("novel", *m.span(1)) for m in PRIVATE_KEY.finditer(text)]
            taken = sorted((s, e) for _, s, e in found)
            mixed = [(s, e) for s, e in announced(text)
                     if any(c.isdigit() for c in text[s:e]) and any(c.isalpha() for c in text[s:e])]
            apart = sorted({*taken, *mixed})
            at = reach = 0
            for start, end in mixed:
                while at < len(taken) and taken[at][0] < end:
                    reach = max(reach, taken[at][1])
                    at += 1
                if reach <= start and novelty(primed, letters + surroundings(text, apart, start, end), text[start:end]) >= MIN_NOVELTY:
                    found.append(("novel", start, end))
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    return find


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans): the secrets in each whole text, one row per input row.

    Positions count code points, ends are exclusive.  Null or empty text has no
    spans; repeated rows each give their own row.
    """
    def make():
        find = span_finder()
        return lambda doc_id, text: (
            doc_id, [{"kind": k, "start": s, "end": e} for k, s, e in find(text)])

    return map_rows(id_and_text(docs, id_col, text_col), f"doc_id long, spans {SPANS}", make)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mask``; null stays null.

    Overlapping spans are replaced once.  Other columns pass through unchanged.
    """
    def make():
        find = span_finder()
        at = columns.index(text_col)

        def redact(*row):
            if not row[at]:
                return row
            text, parts, done = row[at], [], 0
            for _, start, end in find(text):
                if start >= done:
                    parts += [text[done:start], mask]
                done = max(done, end)
            return (*row[:at], "".join([*parts, text[done:]]), *row[at + 1:])

        return redact

    columns = docs.columns
    return map_rows(docs, docs.schema, make)


def span_digest(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
