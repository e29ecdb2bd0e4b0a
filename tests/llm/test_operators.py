"""Corpus operators against plain versions on small rows made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import chat, decontamination, html, jaccard, packing, pii, toxicity, urls, vectors, warc
from fleetlens.llm.components import connected_components
from fleetlens.llm.queries import conversation_digests

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega".split()


def prose(seed: int, words: int) -> str:
    picks = np.random.default_rng(seed).integers(0, 400, words)
    return " ".join(f"{WORDS[p % 24]}{p // 24}" for p in picks)


def edited(text: str, *places: int) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = f"changed{place}"
    return " ".join(words)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")


def plain_components(rows, width=5):
    cut = re.compile(r"[^\x20\x09-\x0D]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        words = cut.findall((text or "").translate(lower))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), lowest[group[i]]) for i in range(len(rows)))


def test_similarity_components_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 3000)  # so that small groups are cut into several tiles
    base, shared = prose(1, 200), prose(2, 60)
    rows = [(10, base), (4, base), (7, base.upper()), (8, ""), (9, None), (11, " \t\n"), (12, "one two"), (13, "ONE two"), (14, "two one")]
    rows += [(100 + k, edited(base, *range(k, 200, 40))) for k in range(25)]
    rows += [(200 + k, edited(base, *range(k % 7, 200, 25 + k))) for k in range(25)]
    rows += [(300 + k, prose(300 + k, 40) + " " + shared) for k in range(20)]
    rows += [(400, prose(9, 20_000)), (401, edited(prose(9, 20_000), 5, 700)), (402, prose(3, 5)), (403, prose(3, 6))]
    found = jaccard.similarity_components(spark, documents(spark, rows).repartition(5))
    assert sorted(map(tuple, found.collect())) == plain_components(rows)


def test_copies_of_a_text_reach_a_tile_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "ID_SLOTS", 32)  # so that nearly all rows pass the bitmap
    repeats, edges = [], jaccard._edges

    def watched(tiles, columns, percent):
        if "shingles" in columns:
            repeats.append(tiles.groupBy("tile", "node").count().where("count > 1").count())
        return edges(tiles, columns, percent)

    monkeypatch.setattr(jaccard, "_edges", watched)
    base = prose(1, 200)
    rows = [(k, base) for k in range(200)] + [(500 + k, edited(base, k)) for k in range(30)] + [(None, edited(base, 50))] * 2
    found = jaccard.similarity_components(spark, documents(spark, rows).repartition(5)).collect()
    assert len(found) == len(rows) and {r.component_id for r in found} == {0}
    assert repeats and not any(repeats)


def test_similarity_components_of_no_rows(spark):
    assert jaccard.similarity_components(spark, documents(spark, [])).count() == 0


def test_connected_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + k) for k in range(1, 50)] + [(5, 5)]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, **{1000 + k: 1000 for k in range(50)}}


def test_packing_loses_no_token_and_pads_little(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [(k, prose(k, 30 + 37 * k)) for k in range(60)] + [(60, None), (61, ""), (62, "é😀 <|endoftext|>\n\n  x"), (63, prose(5, 9000)), (63, "again")]
    pieces = packing.pack_sequences(documents(spark, rows).coalesce(1), folder).collect()
    read = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.doc_tokens, p.start)):
        ids = read.setdefault((p.doc_id, p.doc_tokens), [])
        assert p.start == len(ids) and 4 * p.length == len(p.token_bytes)
        ids += np.frombuffer(p.token_bytes, "<u4").tolist()
    expected = [(i, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows]
    assert read == {(i, len(ids)): ids for i, ids in expected}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048 and 2048 * len(ends) - sum(ends.values()) < 2048


def test_differencing_balances_windows():
    sizes = np.random.default_rng(3).integers(1, 900, 80).tolist()
    groups = packing.balanced_windows(sizes, 9)
    sums = [sum(sizes[i] for i in g) for g in groups]
    assert sorted(i for g in groups for i in g) == list(range(80)) and max(sums) - min(sums) < 20


def plain_segments(scores):
    """The best segment, then the same left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    _, _, a, b = best
    return plain_segments(scores[:a]) + [(a, b)] + [(x + b, y + b) for x, y in plain_segments(scores[b:])]


def test_maximal_segments_equal_repeated_search():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        items = [(int(i), int(i) + 1, float(rng.normal(0.3, 1))) for i in np.flatnonzero(rng.random(25) < 0.5)]
        scores = [toxicity.GAP] * 25
        for start, _, score in items:
            scores[start] = score
        assert [s[:2] for s in toxicity.maximal_segments(items)] == plain_segments(scores)


def test_toxicity_is_learned_from_labels(spark):
    rows = [(k, prose(k, 80) + (" you vile1 wretch" if k % 4 == 0 else "")) for k in range(400)] + [(1000, None), (1001, "")]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = documents(spark, rows)
    model = toxicity.train(spark, docs, labels)
    scores = {r.doc_id: r for r in toxicity.score_texts(spark, docs, model).collect()}
    assert len(scores) == len(rows)
    assert all((scores[k].score >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    assert scores[1000].score == scores[1001].score < 0.5
    passage = max(scores[396].passages, key=lambda p: p.weight)
    assert dict(rows)[396][passage.start : passage.end] in ("you vile1 wretch", "vile1 wretch", "you vile1", "wretch", "vile")
    kept = toxicity.without_toxic(spark, docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in scores.items() if r.score < 0.5}
    without = toxicity.train(spark, docs, labels.where("toxic = 0"))
    assert all(r.score < 0.5 for r in toxicity.score_texts(spark, docs, without).collect())


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


PLAIN_KINDS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) < 256 for x in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
)


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p, ok in PLAIN_KINDS for m in re.finditer(p, text) if ok(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data_equals_plain_matching(spark):
    # Made-up addresses and numbers; the card numbers are published test numbers.
    parts = ["a@b.c_d@e.f", "x@y..z", "me@x.org", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.02.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "+1 (2) 345-6789", "+12+1234567890", "é😀", ".", "@", "%x@a-b.cd", "5"]
    rng = np.random.default_rng(7)
    rows = [(k, "".join(parts[p] + " ,"[rng.integers(2)] * rng.integers(2) for p in rng.integers(0, len(parts), 12))) for k in range(300)]
    rows += [(900, None), (901, ""), (902, "1 " * 20_000), (903, "a" * 50_000 + "@"), (904, "a@b.c " * 2_000)]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        assert [s for s in found[doc_id] if s[0] in ("email", "ip", "card", "phone")] == plain_spans(text or "")


def test_added_kinds_need_checks_and_context(spark):
    # Published example account numbers and a made-up identity number.
    rows = [(1, "pay GB82 WEST 1234 5698 7654 32 now"), (2, "pay GB83 WEST 1234 5698 7654 32 now"), (3, "ssn 123-45-6789"), (4, "part 123-45-6789")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in pii.find_personal_data(documents(spark, rows)).collect()}
    assert found == {1: ["iban"], 2: [], 3: ["national_id"], 4: []}


def test_masking_keeps_everything_else(spark):
    # Made-up addresses.
    rows = [(1, "to a@b.org, from 10.0.0.1!"), (2, None), (3, "300.1.1.1 stays")]
    masked = pii.mask_personal_data(documents(spark, rows))
    assert masked.columns == ["doc_id", "text", "n"]
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "to [EMAIL], from [IP]!", 2: None, 3: "300.1.1.1 stays"}


def test_masking_covers_all_found_spans(spark):
    # Made-up numbers and addresses, and a published example account number.
    rows = [
        (1, "ssn 123-45-6789, part 123-45-6789"), (2, "é😀 +33.1.42.68.53.00."), (3, "GB82 WEST 1234 5698 7654 32"), (4, ""),
        (5, "a@b.c_d@e.f"), (6, "+4111 1111 1111 1111 x"), (7, "part 987-65"),
    ]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(documents(spark, rows)).collect()}
    assert masked[1] == "ssn [NATIONAL_ID], part [NATIONAL_ID]" and masked[2] == "é😀 [PHONE]." and masked[3] == "[IBAN]"
    assert masked[4] == "" and masked[5] == "[EMAIL][EMAIL]" and masked[6] == "+[CARD] x" and masked[7] == "part 987-65"


def test_benchmark_passages_survive_edits_and_layout(spark):
    items = [(k, prose(50 + k, 30)) for k in range(5)] + [(9, "too short"), (10, None)]
    near = edited(items[1][1], 4).replace("changed4", items[1][1].split()[4] + "s")
    rows = [(1, prose(1, 50) + " " + items[0][1].upper().replace(" ", " | ") + " " + prose(2, 9000)), (2, near), (3, prose(4, 300)), (4, None), (5, ""), (6, " ".join(items[2][1].split()[:15])), (7, items[3][1] + items[4][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_passages(spark, documents(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 0, 0), (2, 1, 1), (7, 3, 0), (7, 4, 0)]
    place = next(r for r in found if r.doc_id == 1)
    assert rows[0][1].encode()[place.start_byte : place.end_byte].decode().lower().replace(" | ", " ") == items[0][1]
    kept = decontamination.without_benchmark(spark, documents(spark, rows), benchmark)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}


def test_fewest_edits_equals_full_table():
    rng = np.random.default_rng(2)
    for _ in range(50):
        item, text = rng.integers(0, 3, 12).astype(np.uint8), rng.integers(0, 3, 20).astype(np.uint8)
        cost = [0] * 21
        for i in range(12):
            new = [cost[0] + 1]
            for j in range(20):
                new.append(min(cost[j] + int(item[i] != text[j]), cost[j + 1] + 1, new[j] + 1))
            cost = new
        assert decontamination.fewest_edits(item, text, -13, 21)[0] == min(cost)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><p>Site</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="ad">Buy, buy, buy things, many things, all of the things you could ever want to own</div><!-- <p>no</p> -->
<article><h1>Big &amp; small</h1><p><b>First   line,
goes on<br><p>Second &lt;p&gt; <a href="x">link</a>.</p><script>var t="</p>";</script><aside>Aside</aside><ul><li>One<li>Two</ul><div class="comments"><p>Nice!</p></div></article>
<form><p>Mail</p></form><footer>&copy; us</footer>"""


def test_main_text(spark):
    assert html.main_text(PAGE) == "Big & small\nFirst line, goes on\nSecond <p> link.\nOne\nTwo"
    plain = PAGE.replace("<article>", '<div id="story">').replace("</article>", "</div>")
    assert html.main_text(plain) == html.main_text(PAGE)
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>a<"), (5, "u", "<nav>x</nav>")], "page_id long, url string, html string")
    assert {r.page_id: r.text.count("\n") for r in html.extract_main_text(pages).collect()} == {1: 4, 2: 0, 3: 0, 4: 0, 5: 0}
    assert html.main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_main_text_inside_doubtful_wrappers():
    for start, end in (('<form action="x">', "</form>"), ('<div class="layout with-sidebar">', "</div>"), ('<form><div style="overflow: hidden">', "</div></form>")):
        wrapped = PAGE.replace("<body>", "").replace("<header>", start + "<header>").replace("<form><p>Mail", end + "<form><p>Mail")
        assert html.main_text(wrapped) == html.main_text(PAGE)
        assert html.main_text(wrapped.replace("<article>", "<div>").replace("</article>", "</div>")) == html.main_text(PAGE)
    assert html.main_text('<div class="menu"><p><a href="/">Home</a></p></div>') == ""


def test_archive_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    rows = [(5, "http://a", long), (3, "http://b", long), (4, None, long), (6, "x\r\ny", "short"), (7, "x", "short"), (8, "x", None), (9, "x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/warc")
    back = warc.restore(warc.read_archive(spark, f"{tmp_path}/warc"), F.col("payload").alias("payload")).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in back} == {i: h or "" for i, _, h in rows} and len(back) == len(rows)
    assert {r.page_id: r.refers_to for r in back if r.record_type == "revisit"} == {4: 3, 5: 3}
    assert all(hashlib.sha256(bytes(r.payload)).hexdigest() == r.stated_digest for r in back)


def test_neighbours_equal_scoring_everything(spark):
    rng = np.random.default_rng(1)
    rows = [(int(k), rng.integers(-20, 20, 8).astype(float).tolist()) for k in rng.permutation(700)]
    odd = [(900, None), (950, [1.0, None] * 4), (1000, [float("nan")] * 8), (1050, [1.0, 2.0]), (None, [9.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(4)
    found = sorted(map(tuple, vectors.exact_neighbours(spark, frame, F.col("vec_id") % 50 == 0).collect()))
    expected = []
    for q, a in rows:
        if q % 50 == 0:
            best = sorted((-float(np.dot(a, b)), i) for i, b in rows if i != q)[:5]
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert found == sorted(expected)


def test_url_verdicts(spark):
    rules = [urls.UrlRule("allow", "com"), urls.UrlRule("block", "example.com", "/en/"), urls.UrlRule("allow", "www.example.com", "/en/")]
    cases = [
        ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"), ("http://WWW.Example.com/en/?q", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"), ("http://x.org/bad/?a=http://b", "x.org", "/bad/", None, "block"), ("http://x.org/good", "x.org", "/good", None, "allow"),
        ("http://x.com", "x.com", "", None, "allow"), (None, "", "", None, "allow"), ("x.org/bad", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(k, c[0], 1) for k, c in enumerate(cases)], "page_id long, url string, verdict int")
    listed = spark.createDataFrame([("x.org/bad",), ("x.org/bad",), (None,), ("",)], "url string")
    found = urls.judge_urls(pages, rules, listed).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {k: c[1:] for k, c in enumerate(cases)} and len(found) == len(cases)


def test_conversations_read_back(spark):
    # Made-up chat turns, some with the marks of chat templates in their texts.
    odd = "<|end|> <\\|and|> </s>[INST] ok [/INST] <\\\\|x \\"
    talks = {1: [(0, "system", "s"), (1, "user", odd), (2, "user", None), (3, "assistant", odd), (4, "assistant", ""), (5, "user", "bye")], 2: [(0, "assistant", "é😀")], 3: [(0, None, None)]}
    rows = [(c, *t) for c, turns in talks.items() for t in reversed(turns)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c, turns in talks.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        assert found[c].n_turns == len(turns) and found[c].loss_chars == len(learned)
        assert found[c].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert found[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).where("conv_id = 2").first()
    assert "".join(s.text for s in formatted.segments) == "<|role|>assistant<|text|>é😀<|end|>"


def test_operators_take_tables_without_rows(spark):
    docs = documents(spark, [])
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert packing.pack_sequences(docs, os.environ["TOKENIZER_DIR"]).count() == 0
    assert toxicity.score_texts(spark, docs, toxicity.train(spark, docs, labels)).count() == 0
    assert pii.find_personal_data(docs).count() == decontamination.benchmark_passages(spark, docs, benchmark).count() == 0
    assert html.extract_main_text(pages).count() == urls.judge_urls(pages, [], pages.select("url")).count() == 0
    assert vectors.exact_neighbours(spark, spark.createDataFrame([], "vec_id long, vector array<double>"), F.lit(True)).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_held_out_toxicity(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    kept = labels.where("crc32(cast(doc_id AS string)) % 5 <> 0")
    scores = toxicity.score_texts(spark, docs, toxicity.train(spark, docs, kept)).join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    held = [r for r in scores if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in held]) > 0.95


def fewest_edits_anywhere(item, text):
    """Edits of the best occurrence of ``item`` in ``text``, by the whole table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_benchmark_items_of_all_lengths_equal_a_search_everywhere():
    import pyarrow as pa

    rng = np.random.default_rng(5)
    letters = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    items = [(k, letters(n)) for k, n in enumerate([3, 8, 12, 13, 19, 20, 21, 22, 23, 24, 39, 40, 45, 60, 61, 80] * 4)]
    texts = []
    for _, item in items:
        changed = list(item)
        for _ in range(int(rng.integers(0, len(item) // 20 + 2))):
            place = int(rng.integers(0, len(changed)))
            changed[place : place + int(rng.integers(0, 2))] = letters(int(rng.integers(0, 2)))
        texts.append(f"{letters(20)} {''.join(changed)}, {letters(int(rng.integers(0, 30)))}")
    found = {(row, index.ids[item]): edits for index in decontamination.build_indexes(items) for row, item, edits, *_ in decontamination._matches(index, pa.array(texts))}
    want = {}
    for row, text in enumerate(texts):
        for k, item in items:
            edits = (0 if item in re.findall("[a-h]+", text) else 1) if len(item) <= 12 else fewest_edits_anywhere(item, re.sub("[^a-h]", "", text))
            if edits <= len(item) // 20:
                want[row, k] = edits
    assert found == want and len(want) > 30


def test_many_segments_are_found_in_linear_time():
    items = [(9 * k, 9 * k + 1, 1.0) for k in range(300_000)]  # each stays a segment of its own
    assert len(toxicity.maximal_segments(items)) == len(items)


def test_stems_are_characters_of_any_script():
    import pyarrow as pa

    (*_, stems), = toxicity._stems(pa.array(["приветствие привеет привычка", "abcdef abcdexyz abcd"]))
    assert (stems[0] == stems[1]) and stems[0] == stems[2] and stems[3] == stems[4] != stems[5]


def test_main_text_of_nested_sections_and_odd_attributes():
    block = lambda k: f"<p>Block {k} has some words, and a few more of them, to read.</p>"
    nested = lambda tag: "".join(f"<{tag}>" + "".join(map(block, range(3 * k, 3 * k + 3))) for k in range(4)) + f"</{tag}>" * 4
    for tag in ("div", "section"):
        assert len(html.main_text(f"<body><div class=menu><a href=x>x</a></div>{nested(tag)}</body>").split("\n")) == 12
    page = "<article><p title=it's>one, two</p><p>don't</p><p class='share-price'>three</p><div class=\"social-history\"><p>four</p></div><div class='share-buttons'><p>no</p></div></article>"
    assert html.main_text(page) == "one, two\ndon't\nthree\nfour"


def test_packing_takes_very_long_blanks(spark):
    rows = [(1, "a" + " " * 1_600_000 + "b")]
    assert sum(r.length for r in packing.pack_sequences(documents(spark, rows), os.environ["TOKENIZER_DIR"]).collect()) > 1_000_000 / 16
