"""Corpus operators against brute force on small made-up texts.

Credentials, archive headers inside pages and labels are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest

from citystreams.llm import (
    content_sort, decontamination, main_text, ngram_jaccard, packing, quality, secret_scan, sharding, suffix_tree, warc)

DOCS = "doc_id long, text string, source string, hash string, slice int"


def docs_of(spark, texts, sources=None):
    """Documents with odd extra columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, (sources or {}).get(i), None, None) for i, t in enumerate(texts)], DOCS)


def words(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def test_equal_texts_keep_one_row(spark):
    texts = ["Same Text", "same text", "SAME TEXT", "É", "é", None, "", "x" * 200_000, "x" * 200_000]
    found = {r.doc_id: r for r in content_sort.exact_duplicates(docs_of(spark, texts)).collect()}
    assert [found[i].keep_id for i in range(9)] == [0, 0, 0, 3, 4, 5, 5, 7, 7]
    assert [found[i].group_size for i in range(9)] == [3, 3, 3, 1, 1, 2, 2, 2, 2]
    largest = content_sort.exact_duplicates(docs_of(spark, texts), keep="largest").where("kept").collect()
    assert {r.doc_id for r in largest} == {2, 3, 4, 6, 8}
    assert content_sort.exact_duplicates(docs_of(spark, [])).count() == 0


def test_benchmark_passages_equal_brute_force(spark):
    item, short = words(1, 25), ["Alpha", "beta", "gamma"]
    texts = [" ".join(words(2, 30) + item[3:15] + words(3, 30)), " ".join(item[:9]), "x, ALPHA; beta-gamma!", " ".join(item * 3), None, ""]
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(short)), (9, None), (10, "?!")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs_of(spark, texts), items).collect()}
    assert [found[i].n_hit for i in range(6)] == [12, 0, 3, 75, 0, 0]
    assert [found[i]["items"] for i in range(6)] == [["7"], [], ["8"], ["7"], [], []]
    assert not decontamination.contamination(docs_of(spark, texts), items.where("false")).where("contaminated").count()


def test_similar_documents_equal_brute_force(spark):
    base = words(4, 120)
    texts = [" ".join(base), " ".join(base[:60] + ["changed"] + base[61:]), " ".join(base[:90]), " ".join(base).upper(),
             " ".join(words(5, 120)), "a b", "A  b", "a", None, "", " ".join(base[:20] + words(6, 100))]
    texts += [" ".join(base[:i] + ["new"] + base[i + 1:i + 40] + ["other"] + base[i + 41:]) for i in range(10, 70, 7)]
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r for r in ngram_jaccard.similar_documents(docs_of(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_secrets_have_exact_places_and_owners(spark):
    key = "0123456789abcdef" * 2
    texts = [f"é password = 'hunter2hunter2' {key}", "token: short; api_key=AKIAABCDEFGHIJKL", f"see {key}", f"see {key}", None, "clean"]
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(docs_of(spark, texts, {0: "a", 2: "b", 3: "c"})).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0]] == [("assign", 2, 28), ("hex", 30, 62)]
    assert [(s.kind, s.start, s.end) for s in found[1]] == [("assign", 14, 38), ("access", 22, 38)]
    assert [s.live for s in found[0]] == [True, False] and not found[4] and not found[5]
    assert texts[0][2:28] == "password = 'hunter2hunter2"


def test_archives_return_their_pages(spark, scratch):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello"
    html = ["<p>é</p>", f"before {inner} after", inner, "<p>é</p>", None, "", "WARC/1.1\r\n" * 3, inner + "\r\n\r\n" + inner]
    pages = spark.createDataFrame([(i, f"http://x/{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(pages.coalesce(1), scratch)
    records = warc.read_archive(spark, scratch)
    found = {r.page_id: r for r in warc.page_records(records).collect()}
    assert len(found) == records.count() == len(html)
    assert [found[i].payload_bytes for i in range(len(html))] == [len((h or "").encode()) for h in html]
    assert {i: found[i].refers_to for i in found if found[i].record_type == "revisit"} == {3: 0, 5: 4}
    assert {bytes(r.payload).decode() for r in records.collect()} == {h or "" for h in html}


def test_archives_survive_a_change_of_cores(spark, scratch):
    pages = spark.range(4000).selectExpr("id as page_id", "'u' as url", "repeat(concat('page ', id, ' '), 200) as html")
    warc.write_archive(pages.coalesce(1), scratch)
    cores = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(cores, 2)
        records = warc.read_archive(spark, scratch)
        spark.conf.set(cores, 8)  # as when executors join while the job runs
        found = warc.page_records(records).select("page_id").collect()
    finally:
        spark.conf.unset(cores)
    assert sorted(r.page_id for r in found) == list(range(4000))


def test_contexts_raise_held_out_likelihood(spark):
    phrases = ["the red fox runs home", "a small boat sails north", "we count every single word"]
    draw = random.Random(1)
    texts = [" ".join(draw.choice(phrases) for _ in range(20)) for _ in range(40)] + [None, ""]
    docs = docs_of(spark, texts)
    found = {r.doc_id: r for r in suffix_tree.score_documents(docs, docs.where("doc_id < 30")).collect()}
    assert all(found[i].score > found[i].base_score + 20 for i in range(30, 40))
    assert found[40].n_tokens == 1 and found[40].base_score == pytest.approx(np.log10(30.5 / (30 * 101 + 0.5 * 17)))
    assert suffix_tree.score_documents(docs, docs.where("false")).count() == len(texts)


def test_contexts_need_the_same_count_in_a_large_corpus(spark):
    filler = " ".join(words(11, 50_000))
    texts = [filler] * 30 + ["rare pair"] * 8 + ["pair rare"]
    docs = docs_of(spark, texts)
    found = {r.doc_id: r for r in suffix_tree.score_documents(docs, docs.where("doc_id < 38")).collect()}
    assert found[30].train_tokens > 1_500_000 and found[30].score > found[30].base_score + 5


def test_long_contexts_tell_what_short_ones_cannot(spark):
    # The first word alone tells the last one.
    texts = [f"{first} goes on and on {last}" for first, last in (("red", "home"), ("blue", "away")) for _ in range(50)]
    docs = docs_of(spark, texts + ["red goes on and on away"])
    found = {r.doc_id: r for r in suffix_tree.score_documents(docs, docs.where("doc_id < 100")).collect()}
    assert found[0].score > found[100].score + 1


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's fine, isn't it. OK!!, yes", None, "", "é. ñ, x", "<|endoftext|> a", " ".join(words(8, 5000)), "a.b c", "odd\x01word \x01 !!\x01 end"]
    own, packed = Tokenizer.from_file(path), {}
    rows = packing.pack_documents(docs_of(spark, texts), path).collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        packed.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert packed == {i: own.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= packing.SEQUENCE


def test_word_tokens_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, mine, draw = Tokenizer.from_file(path), packing.WordTokens(path, 1), random.Random(4)
    letters = "aeiostn" * 3 + "éèüßÉÜñŷǆǅİıſ" + "жд中ªº'.,;5 "
    for _ in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(30)))
        assert np.frombuffer(mine.ids(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids + [1], text


def test_pipeline_ignores_benchmark_items_without_a_full_passage(spark, scratch):
    import corpus_pipeline
    passage = " ".join(words(21, 12))
    spark.createDataFrame([(1, "word"), (2, passage), (3, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = docs_of(spark, ["one word here", f"before {passage} after", None, ""])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()) == [0, 2, 3]
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.where("false"), scratch).count() == 0


def test_shards_are_even_and_keep_equal_texts(spark):
    texts = [" ".join(words(i, 1 + i % 50)) for i in range(300)] + ["again"] * 20 + [None, ""]
    rows = sharding.shard_documents(docs_of(spark, texts), shards=4, batch=40).collect()
    loads, places, of_text = [0] * 4, [[] for _ in range(4)], {}
    for row in rows:
        loads[row.shard] += row.size
        places[row.shard].append(row.slot)
        of_text.setdefault(texts[row.doc_id] or "", set()).add(row.shard)
    assert max(loads) - min(loads) < 0.05 * sum(loads) / 4
    assert all(sorted(p) == list(range(len(p))) for p in places) and all(len(s) == 1 for s in of_text.values())


def test_classifier_finds_held_out_noise(spark):
    texts = [" ".join(words(i, 40)) for i in range(60)] + ["!! ".join(words(i, 40)).upper() for i in range(60)] + [None, ""]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "doc_id long, label int")
    scores = {r.doc_id: r.quality_score for r in quality.with_score(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(120)) and 0 <= scores[120] == scores[121] <= 1


def test_main_text_in_layouts_without_an_article_element(spark):
    draw, pages = random.Random(3), []
    for i in range(60):
        body = "".join(f"<p>{' '.join(words(i * 9 + k, 12))}.</p>" for k in range(draw.randrange(1, 6)))
        pages.append((i, "u", f"<nav><ul><li><a href=x>Home</a></li></ul></nav><article><h1>T{i}</h1>{body}</article><footer>Legal &amp; terms</footer>"))
    field = main_text.train(spark.createDataFrame(pages, "page_id long, url string, html string"))
    odd = ("<script>var a='</p>'</script><div class='menu'>Home</div><div id=content><p>One &amp;  two<br>three.<p>Four <b>fi</b>ve.</div>"
           "<div class=comments><p>I agree with this.</p></div><div class='cookie notice'>We use cookies.</div>")
    rows = main_text.main_texts(spark.createDataFrame([(1, "u", odd), (2, "u", None), (3, None, "")], "page_id long, url string, html string"), field)
    assert {r.page_id: r.text for r in rows.collect()} == {1: "One & two three. Four five.", 2: "", 3: ""}
    assert re.match("T0 w", main_text.main_texts(spark.createDataFrame(pages[:1], "page_id long, url string, html string"), field).first().text)


def test_main_text_where_few_or_no_pages_are_labelled(spark):
    schema = "page_id long, url string, html string"
    plain = [(i, "u", f"<div class=menu><a href=x>Home</a></div><div class=post><p>Text {' '.join(words(i, 12))}.</p></div><div class=footer>Legal</div>")
             for i in range(80)]
    pages = spark.createDataFrame(plain, schema)
    rows = main_text.main_texts(pages, main_text.train(pages)).collect()
    assert all(r.text == f"Text {' '.join(words(r.page_id, 12))}." for r in rows)
    marked = [(100 + i, "u", f"<nav>Home</nav><article><p>{' '.join(words(i, 12))}.</p></article>") for i in range(25)]
    empty = [(200 + i, "u", f"<article></article><div class=zzz>{i}</div>") for i in range(80)]
    field = main_text.train(spark.createDataFrame(plain + marked + empty, schema), most=25)
    assert main_text.main_texts(spark.createDataFrame(marked[:1], schema), field).first().text == " ".join(words(0, 12)) + "."
