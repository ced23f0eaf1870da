"""Text operators' queries against plain Python over whole tables of documents."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tablewright.llm.decontamination import contaminated_documents
from tablewright.llm.exact_dedup import exact_copies
from tablewright.llm.secret_scan import secret_findings
from tablewright.llm.sharding import sharded_documents
from tablewright.llm.url_filter import RULES, page_verdicts
from tablewright.plans.tables import load


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def texts(spark, tables, name="documents", key="doc_id"):
    return [(r[0], r[1]) for r in load(spark, tables, name).select(key, "text").collect()]


def test_secrets(spark, tables):
    word = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    patterns = {
        "assign": word + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    wanted = {}
    for doc, text in texts(spark, tables):
        spans = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, pattern) in enumerate(patterns.items())
            for m in re.finditer(pattern, text or "")
            if len(m[1]) >= least[kind]
        ]
        counts = Counter(s.split(":")[0] for *_, s in spans)
        listed = ",".join(s for *_, s in sorted(spans))
        wanted[doc] = (*(counts[k] for k in patterns), hashlib.sha256(listed.encode()).hexdigest())
    rows = secret_findings(spark, tables).collect()
    assert {r[0]: tuple(r[1:5]) for r in rows} == wanted and len(rows) == len(wanted)
    for row in rows:
        base = ",".join(s for s in row.spans.split(",") if s and not s.startswith("owned:"))
        assert hashlib.sha256(base.encode()).hexdigest() == row.base_sha256


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_decontamination(spark, tables):
    windows = defaultdict(set)
    for item, text in texts(spark, tables, "benchmark", "item_id"):
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    lengths = {len(w) for w in windows}
    wanted = {}
    for doc, text in texts(spark, tables):
        words, hit, items = words_of(text), set(), set()
        for size in lengths:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit |= {*range(i, i + size)}
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        wanted[doc] = (len(words), len(hit), len(items), digest, bool(hit))
    rows = contaminated_documents(spark, tables).collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == wanted and len(rows) == len(wanted)
    assert any(w[4] for w in wanted.values())


def test_exact_copies(spark, tables):
    groups = defaultdict(list)
    for doc, text in texts(spark, tables):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc)
    wanted = {
        (doc, min(docs), len(docs), doc == min(docs), hashlib.sha256(text.encode()).hexdigest())
        for text, docs in groups.items()
        for doc in docs
    }
    rows = exact_copies(spark, tables).collect()
    assert {tuple(r) for r in rows} == wanted and len(rows) == len(wanted)


def test_url_rules(spark, tables):
    wanted = {}
    for page, url in load(spark, tables, "pages").select("page_id", "url").collect():
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        fitting = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        best = max(fitting, key=lambda r: len(r[1] + r[2]), default=None)
        wanted[page] = (host.lower(), path, best and best[1] + best[2], best and best[0])
    rows = page_verdicts(spark, tables).collect()
    assert len(rows) == load(spark, tables, "pages").count()
    for r in rows:
        host, path, rule, verdict = wanted[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_shards(spark, tables):
    docs = dict(texts(spark, tables))
    rows = sharded_documents(spark, tables).collect()
    assert len(rows) == len(docs)
    slots, load_of = defaultdict(list), Counter()
    for r in rows:
        data = (docs[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        load_of[r.shard] += r.size
    assert set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in rows)
    assert max(load_of.values()) - min(load_of.values()) <= 2 * largest
