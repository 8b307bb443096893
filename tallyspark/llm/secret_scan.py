"""Secrets in texts: known formats, and strings that compress badly where a secret belongs.

A string next to a word such as ``credential`` is measured by the bytes it adds to a
Zstandard frame whose dictionary holds common identifiers and the text around the string.
Repeated names and code cost a few bytes; a random key costs as much as any random string of
its length and alphabet.  Words that the frame doesn't know cost that much too, so they are
told by their letter pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm.token_counts import slices
from tallyspark.sources.tables import read_table

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

# Words that announce a credential up to 24 characters before it on the same line.
SENSITIVE = ("password", "passwd", "secret", "token", "key", "credential", "bearer", "authorization", "private", "signature")
ANNOUNCED = re.compile(r"(?:" + "|".join(SENSITIVE) + r")[^\n]{0,24}\Z", re.I | re.A)
REACH = 24 + max(map(len, SENSITIVE))
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:=++(?![A-Za-z0-9+/_-]))?")
# Identifiers and phrases of code and configuration that are not secrets.
IDENTIFIERS = (
    b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 username user_name client_id session_id request_id "
    b"access_token refresh_token token_type expires_in api_key secret_key private_key public_key password_hash authorization "
    b"bearer credentials configuration environment production development localhost example placeholder changeme your-key-here "
    b"import function return string integer boolean default parameter response version timestamp created_at updated_at "
)
SURROUNDINGS = 400
# Share of what a random string adds to the frame that a string must add to be reported.
NOVELTY = 0.8
# Alphabets of keys, smallest first.
ALPHABETS = (
    digits, digits + "abcdef", digits + "ABCDEF", ascii_lowercase, ascii_uppercase, ascii_uppercase + "234567", digits + ascii_lowercase,
    digits + ascii_uppercase, ascii_letters, digits + ascii_letters, digits + ascii_letters + "+/_-",
)
# The letter pairs that make up most of the words in European languages and in code.
PAIRS = frozenset(
    "ab ac ad ag ai al am an ap ar as at au be bi bl bo ca ce ch ci ck cl co ct de di do ea ec ed ee ef eg ei el em en ep er es et ev ex fi fo "
    "ge gh ha he hi ho ia ib ic id ie if ig il im in io ir is it iv ke la ld le li ll lo ly ma me mi mo mp na nc nd ne ng ni no ns nt "
    "ob oc od of ol om on op or os ot ou ow pa pe pl po pr ra rc rd re ri ro rs rt ru sa sc se sh si so sp ss st su ta te th ti to tr "
    "tu ty ue ui ul um un up ur us ut va ve vi wa we wi".split()
)


def added_bytes(value: str, before: str, after: str) -> int:
    """Compressed bytes that ``value`` adds where the identifiers and its surroundings are known."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + f"{after}\n{before}".encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_dict_id=False).compress
    return len(pack(value.encode())) - len(pack(b""))


def random_like(value: str) -> str:
    """A random string with the length and alphabet of ``value``, always the same one."""
    body = value.rstrip("=")
    alphabet = next((a for a in ALPHABETS if set(body) <= set(a)), ALPHABETS[-1])
    return "".join(Random(len(body)).choices(alphabet, k=len(body))) + value[len(body):]


def reads_like_words(value: str) -> bool:
    """Whether at least half of the neighbouring characters are common letter pairs."""
    joined = re.sub("[+/_=-]", "", value.lower())
    return 2 * sum(joined[i:i + 2] in PAIRS for i in range(len(joined) - 1)) >= len(joined) - 1


def is_novel(value: str, before: str, after: str) -> bool:
    """Whether ``value`` compresses as badly as a random string and isn't made of words.  Words
    mixed with digits count as well if they add nearly their length: they may be a passphrase."""
    added = added_bytes(value, before, after)
    if added >= NOVELTY * len(value) and re.search("[0-9]", value) and re.search("[A-Za-z]", value):
        return True
    return not reads_like_words(value) and added >= NOVELTY * added_bytes(random_like(value), before, after)


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the known formats in ``text``, in code points, end exclusive."""
    lowered, spans = text.lower(), []
    if any(w in lowered for w in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_novel(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Strings in sensitive places that don't compress; those that overlap ``known`` spans are
    left out."""
    lowered, spans = text.lower(), []
    if not any(w in lowered for w in SENSITIVE):
        return spans
    passed, covered = 0, 0  # known spans that start before a candidate's end, and how far they reach
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        value = m[0]
        while passed < len(known) and known[passed][0] < end:
            covered = max(covered, known[passed][1])
            passed += 1
        if start < covered or not ANNOUNCED.search(text, max(0, start - REACH), start):
            continue
        if is_novel(value, text[max(0, start - SURROUNDINGS):start], text[end:end + SURROUNDINGS]):
            spans.append((start, end, "novel"))
    return spans


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for s, e, k in spans)


def scan_secrets(texts: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per text with the number of spans of each known format, a digest of those spans
    and all spans as ``kind:start:end``, by start.

    Null texts count as empty; texts without secrets have zero counts and empty ``spans``.
    """
    kind = texts.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, values in slices(batch.column(text)):
                for value in values:
                    known = find_spans(value or "")
                    counts = [sum(k == kind for *_, k in known) for kind in KINDS[:3]]
                    spans = sorted(known + find_novel(value or "", known), key=lambda s: (s[0], KINDS.index(s[2])))
                    rows.append((*counts, sha256(_joined(known).encode()).hexdigest(), _joined(spans)))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            found = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *found], [key, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return texts.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def run_scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document under ``folder``."""
    return scan_secrets(read_table(spark, folder, "documents"))
