"""Find credentials in texts: known forms by pattern, others by tests of randomness.

Known forms are assignments to a secret's name, cloud access keys and long
hexadecimal runs. Other long tokens that mix letters and digits go through a
battery of tests. Their characters tell the encoding (hexadecimal, base 32 or
base 64). A token counts as random if its symbols pass chi-squared uniformity,
a runs test and a serial-correlation test, and if text could hardly have made it:
pairs of letters and changes of case are compared with those of real names, paths
and addresses, and the false-discovery rate over all tokens of a document is held down.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.llm.tokens import SLICE_BYTES, row_slices, text_buffers

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 6, 20, 24, 20

ENCODINGS = {
    "hex": b"0123456789abcdef",
    "HEX": b"0123456789ABCDEF",
    "base32": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
# Chance below which a test says "not random", and the accepted share of false discoveries.
NOT_RANDOM = 0.001
FALSE_DISCOVERIES = 0.01
# Quarter bits, as characters from "0" on, that text-like tokens take for each letter a-z after each letter and, last, after
# another symbol; and for a lower-case letter, capital, digit or mark after each two of these. Measured on the 27722
# different names, paths and addresses of 8 or more characters in Python's standard library.
LETTER_BITS = (
    b"[C?@XNCZE[I<@>aCa<?:GDMJJ[;LEN>RTT>CY:JP@D^ABK<[R^AQ=VIN=LR>DX>@NT8LUBG<CSZ^Nk"
    b"?LKB6HNR;SYANN>MZECG>PPUKiAM??HEISMZSBD<MEK:<>OGJBJV?YII??KY7`f@PS:Tf>FC@YTfJf"
    b"ENOM5QE@>e[BIAGLe?=GCQV[TS7SRN8RYS=eRJIN;R_BK@GYW[O[EF@CEFCbRXP@B8=EZF>>_G`IdF"
    b"?WJQ7QWW?Q?QQW=?WW?N:WWWNWBKGH5LEL<`RBQDIGMG=IKPB`WZ=KLC7LTS:eU?QP<IbTEADOTkCX"
    b"9ENM7VZU?hUHDM<=hREJEYWbNh>S?<=D<QB[JIOG@KVO?:EIU`RaGG@>UHH[L]HB@9EAg:CCAIDLZS"
    b":RKK:NTJAiV>VQ=AS;F?FOPcCiYSPYPSYPYYYDSFYNPCJP1SPYYY=RFF8LEW=aJKDG<LcB?@GJP]Ea"
    b"DUCR9LOB=^IGNQAAQO>8AROTEe>PFI8JU?:_PHKN?HY>CCDRN[CVFBFI?GIiCb[;A:I@i=?<QTiPi]"
    b"9QQX3NOV=c]XNSKQcQTUZ]NcVZ:SJI?OTC8[XFG?>Ma<?LSSHLaaFM<L>J`K>`VFCNL<YNG6OQQE@V"
    b"KFFICGRMDaUCD>I8UD;;WKFWIK?ZNT2TZZ>ZZGGOATZMTZQZZZKMAC>AAADCAPKBACD@OA=AEHFNUS"
)
KIND_BITS = (
    b"1GR>0BZV:G2:0FDE0GOPL1L<G?38G0GD4G6:57=:CJ1<7;3U0XRM62QM?O1?39J8"
)

SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True
_TOKEN = np.zeros(256, bool)
_TOKEN[list(ENCODINGS["base64"] + b"-_")] = True
_LETTER = (np.frombuffer(LETTER_BITS, np.uint8).reshape(27, 26) - 48) / 4
_KIND = (np.frombuffer(KIND_BITS, np.uint8).reshape(4, 4, 4) - 48) / 4


def _runs(mask: np.ndarray, edges: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of at least ``least`` within each text."""
    held = np.zeros(len(mask) + 2, bool)
    held[1:-1] = mask
    cut = np.zeros(len(mask) + 1, bool)
    cut[edges] = True
    start = np.flatnonzero(held[1:] & (~held[:-1] | cut))
    end = np.flatnonzero(held[:-1] & (~held[1:] | cut))
    long = end - start >= least
    return start[long], end[long]


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def encoding_of(token: bytes) -> bytes | None:
    """The smallest alphabet that holds a token of letters and digits; None for plain words and numbers."""
    symbols = set(token)
    if not symbols & set(b"0123456789") or not symbols - set(b"0123456789+/-_"):
        return None
    return next((a for a in ENCODINGS.values() if symbols <= set(a)), None)


def text_bits(token: bytes) -> float:
    """Bits that a token takes when its letters and kinds of symbols follow each other as in names, paths and addresses."""
    codes = np.frombuffer(token, np.uint8)
    letter = ((codes | 32) - 97).astype(np.int64)
    is_letter = _TOKEN[codes] & (letter < 26) & (codes >= 65)
    digit = (codes >= 48) & (codes <= 57)
    kind = np.where(is_letter, np.where(codes >= 97, 0, 1), np.where(digit, 2, 3))
    after = np.concatenate([[3, 3], kind])
    last = np.concatenate([[26], np.where(is_letter, letter, 26)[:-1]])
    symbols = np.where(is_letter, _LETTER[last, np.minimum(letter, 25)], np.where(digit, math.log2(10), 2.0))
    return float((symbols + _KIND[after[:-2], after[1:-1], kind]).sum())


def randomness(token: bytes) -> tuple[float, float]:
    """(lowest chance of the battery if the token is random, chance that text looks so much more like a random token)."""
    token = token.rstrip(b"=")
    alphabet = encoding_of(token)
    if alphabet is None or len(token) < MIN_RANDOM:
        return 0.0, 1.0
    n, k = len(token), len(alphabet)
    # Text takes x bits more than a random token would with a chance of at most 2^-x.
    as_text = 2.0 ** min(0.0, n * math.log2(k) - text_bits(token))
    if as_text > FALSE_DISCOVERIES:
        return 0.0, as_text
    values = np.array([alphabet.index(c) for c in token], float)
    chi = float(((np.bincount(values.astype(int), minlength=k) - n / k) ** 2).sum() * k / n)
    # The chi-squared distribution's cube root is nearly normal.
    even = _normal_tail(((chi / (k - 1)) ** (1 / 3) - 1 + 2 / (9 * (k - 1))) / math.sqrt(2 / (9 * (k - 1))))
    high = values >= k / 2
    ups = int(high.sum())
    expected = 2 * ups * (n - ups) / n + 1
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 2 * _normal_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - expected) / spread)
    centred = values - values.mean()
    correlation = float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9))
    serial = 2 * _normal_tail(abs(correlation + 1 / n) * math.sqrt(n))
    return min(even, runs, serial), as_text


def discoveries(chances: list[float], rate: float = FALSE_DISCOVERIES) -> list[bool]:
    """Benjamini-Hochberg: which findings keep the expected share of false ones at ``rate``."""
    ranked = sorted(chances)
    limit = max((p for i, p in enumerate(ranked, 1) if p <= rate * i / len(ranked)), default=-1.0)
    return [p <= limit for p in chances]


def _spans(column: pa.Array) -> pa.Array:
    """Secrets of each text, found slice by slice."""
    offsets, _ = text_buffers(column)
    parts = [_slice_spans(column.slice(at, to - at)) for at, to in row_slices(offsets, 4 * SLICE_BYTES)]
    return pa.concat_arrays([pa.array([], _SPAN_TYPE), *parts])


def _slice_spans(column: pa.Array) -> pa.Array:
    offsets, data = text_buffers(column)
    base, view = offsets[0], data[offsets[0] : offsets[-1]]
    edges = offsets - base
    found: dict[int, set[tuple[int, int, int]]] = {}
    row_of = lambda at: int(np.searchsorted(edges, at, side="right")) - 1
    for start, end in zip(*_runs(_HEX[view], edges, MIN_HEX)):
        found.setdefault(row := row_of(start), set()).add((int(start - edges[row]), 2, int(end - edges[row])))
    whole = view.tobytes()
    lowered = whole.lower()
    for names, text, pattern, kind in ((NAMES, lowered, ASSIGN, 0), ((b"AKIA",), whole, ACCESS, 1)):
        rows = set()
        for name in names:
            at = text.find(name)
            while at >= 0:
                rows.add(row := row_of(at))
                at = text.find(name, int(edges[row + 1]))
        for row in rows:
            for m in pattern.finditer(whole[edges[row] : edges[row + 1]]):
                if len(m[2]) >= MIN_ASSIGNED if kind == 0 else len(m[0]) >= MIN_ACCESS:
                    found.setdefault(row, set()).add((m.start(), kind, m.end()))
    tokens: dict[int, list[tuple[int, int]]] = {}
    for start, end in zip(*_runs(_TOKEN[view], edges, MIN_RANDOM)):
        tokens.setdefault(row := row_of(start), []).append((int(start - edges[row]), int(end - edges[row])))
    for row, places in tokens.items():
        text = whole[edges[row] : edges[row + 1]]
        known = found.get(row, set())
        places = [(a, b) for a, b in places if encoding_of(text[a:b]) and not any(a < e and s < b for s, _, e in known)]
        tested = [randomness(text[a:b]) for a, b in places]
        for (a, b), (random, _), real in zip(places, tested, discoveries([p for _, p in tested])):
            if real and random >= NOT_RANDOM:
                found.setdefault(row, set()).add((a, 3, b))
    rows = []
    for row in range(len(column)):
        if row not in found:
            rows.append([])
            continue
        # Offsets count code points: bytes that do not continue a character.
        points = np.concatenate([[0], np.cumsum((view[edges[row] : edges[row + 1]] & 0xC0) != 0x80)])
        rows.append([{"kind": KINDS[k], "start": int(points[s]), "end": int(points[e])} for s, k, e in sorted(found[row])])
    return pa.array(rows, _SPAN_TYPE)


def secret_spans(text: Column) -> Column:
    """Spans of secrets in a text, by start: kind, start and end in code points, end exclusive.

    Null, empty and clean texts give an empty array. Spans of different kinds may overlap.
    """

    def find(column: pa.Array) -> pa.Array:
        return _spans(column)

    return F.arrow_udf(find, SPANS)(text)


def _masked(text: str, spans: list[dict], mark: str) -> str:
    """The text with ``mark`` in place of every span; of two that overlap, the later one is taken whole."""
    parts, done = [], len(text)
    for span in sorted(spans, key=lambda s: (-s["end"], s["start"])):
        start, end = span["start"], min(span["end"], done)
        if start < end:
            parts += [text[end:done], mark]
            done = start
    return "".join([text[:done], *reversed(parts)])


def _redacted(column: pa.Array, mark: str) -> pa.Array:
    """The texts that hold secrets, with these masked; null for all others, so that no clean text is copied."""
    offsets, _ = text_buffers(column)
    parts = []
    for at, to in row_slices(offsets, 4 * SLICE_BYTES):
        texts = column.slice(at, to - at)
        found = _slice_spans(texts).to_pylist()
        parts.append(pa.array([_masked(text.as_py(), spans, mark) if spans else None for text, spans in zip(texts, found)], column.type))
    return pa.concat_arrays([pa.array([], column.type), *parts])


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the text column by ``mark``; other columns and clean texts stay as they are."""

    def redact(column: pa.Array) -> pa.Array:
        return _redacted(column, mark)

    return docs.withColumn(text_col, F.coalesce(F.arrow_udf(redact, "string")(F.col(text_col)), F.col(text_col)))
