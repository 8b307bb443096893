"""Text operators against the SentencePiece library, brute force and exact round trips.

All personal data and credentials below are made up for the tests.
"""

import random
import re
from hashlib import sha256
from string import ascii_letters, digits

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tallyspark.llm import decontaminate, near_copies, packing, piece_codec, quality, secret_scan, surrogates, token_counts
from tallyspark.llm.pieces import default_model

DOCS = "doc_id long, text string, n_tokens string, score string, node string"
ODD = ["", None, " ", "   a  b ", "x\n\n y\t", "é ﬁ 漢字 тест 😀", "a" * 3000, " " * 70 + "x", "▁a ▁", "word " * 5000, "word " * 5000, "\0\1 z"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def docs(spark, texts):
    """Rows with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def random_texts(n=200):
    pick = random.Random(5)
    return ["".join(pick.choice("aeinst   \n\t.,)(=01éя漢▁😀") for _ in range(pick.randint(1, 80))) for _ in range(n)]


def test_token_counts_equal_the_library(spark, library):
    texts = ODD + random_texts()
    rows = token_counts.count_tokens(docs(spark, texts), default_model()).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_bytes for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs(spark, []), default_model()).count() == 0


def test_token_counts_of_long_stretches_without_spaces(library):
    counter, pick = token_counts.SymbolCounter(token_counts.Vocabulary(default_model())), random.Random(6)
    texts = ["".join(pick.choices(letters, k=n)) for letters in (ascii_letters + digits + "+/", "etaoin", "aé=-漢字▁0 \n", "= ", " ") for n in (99, 101, 2_000, 30_000)]
    assert counter.count_texts(texts) == [len(library.encode(t)) for t in texts]
    million = "".join(pick.choices(ascii_letters + digits + "+/", k=1_000_000))
    assert counter.count_texts([million]) == [len(library.encode(million))]


def test_encoding_equals_the_library_and_decodes_back(spark, library):
    texts = ODD + random_texts()
    rows = piece_codec.encode_frame(docs(spark, texts), default_model()).collect()
    assert {r.doc_id: r.token_ids for r in rows} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id for r in rows if not r.restored} == {i for i, t in enumerate(texts) if "▁" in (t or "")}


def test_encoding_of_long_stretches_without_spaces(library):
    encoder = piece_codec.shared_encoder(default_model())
    for text in ("ab" * 30_000, "x" + "😀" * 5_000 + "hello", "=" * 7_777, "internationalization" * 3_000, "漢字かな" * 4_000):
        assert encoder.encode_texts([text])[0].tolist() == library.encode(text)


def test_packing_loses_no_token(spark, library):
    texts = ODD + random_texts(40)
    found = {}
    for r in packing.pack_documents(docs(spark, texts), default_model(), length=64).collect():
        ids = np.frombuffer(r.token_ids, "<u2")
        assert len(ids) == 64 and r.position_resets == r.cumulative_lengths[:-1] and not ids[r.n_tokens:].any()
        for doc, at, a, b in zip(r.doc_ids, r.token_offsets, r.cumulative_lengths, r.cumulative_lengths[1:]):
            found.setdefault(doc, {})[at] = ids[a:b].tolist()
    joined = {d: [i for at in sorted(p) for i in p[at]] for d, p in found.items()}
    assert joined == {i: library.encode(t) for i, t in enumerate(texts) if t}


def test_packing_puts_pieces_where_they_fit_best():
    lengths = [5, 3, 8, 2, 2]
    rows = packing.pack(lengths, 10)
    assert [sum(lengths[i] for i in row) for row in rows] == [10, 10] and sorted(sum(rows, [])) == [0, 1, 2, 3, 4]


def test_secret_spans_follow_the_patterns(spark):
    key = "q7Gk2mZx9RtLw4VbN8sD"
    texts = ["PassWord = 'hunter22' and token: abc", "AKIA" + "A1" * 8 + " " + "0f" * 13, None, "", f"the credential file says {key} here", "our secret santa list is long"]
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(docs(spark, texts)).collect()}
    assert [(r.n_assign, r.n_access, r.n_hex) for _, r in sorted(rows.items())] == [(1, 0, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert rows[0].spans == "assign:0:20" and rows[0].base_sha256 == sha256(b"assign:0:20").hexdigest()
    assert rows[4].spans == f"novel:25:{25 + len(key)}" and rows[5].spans == "" and rows[2].base_sha256 == sha256(b"").hexdigest()


@pytest.mark.parametrize("word", secret_scan.SENSITIVE)
def test_unquoted_secrets_are_found(word):
    key = "wJ4lrXUt9FEMIK7MDENGbPxRf1CYq8Zs"  # made up
    for before in (f"{word.upper()}_ID=", f"https://x.org/?{word}_v=", f"the {word} ACCESS_ID_SETTING="):
        start = len(before)
        assert secret_scan.find_novel(f"{before}{key}==\n", []) == [(start, start + len(key) + 2, "novel")]
    assert secret_scan.find_novel(f"{word}\nabout {key}", []) == []


@pytest.mark.parametrize("alphabet, length", [("0123456789ABCDEF", 64), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 128), (ascii_letters + digits + "+/", 2000), (ascii_letters, 32), (digits, 40)])
def test_random_keys_of_any_length_and_alphabet_are_found(alphabet, length):
    pick = random.Random(9)
    for _ in range(20):
        key = "".join(pick.choices(alphabet, k=length))
        assert secret_scan.find_novel(f"private: {key}", []) == [(9, 9 + length, "novel")]


def test_words_and_repeats_are_no_secrets():
    for name in ("internationalization", "Geschwindigkeitsbegrenzung", "calculate_monthly_average_temperature", "getAccessTokenFromServer", "desarrollo-sostenible-del-pais", "MAX_CONNECTION_POOL_SIZE", "-" * 30, "0" * 20):
        assert secret_scan.find_novel(f"the key {name} here", []) == []


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 7))) for _ in range(n))


def test_near_copies_share_a_class(spark):
    base = prose(1, 200)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    texts = [base, near, base, prose(2, 200), " ".join(words[:60]), "", "", None, None, "two words"]
    rows = docs(spark, texts)
    classes = dict(near_copies.near_copy_classes(rows.unionByName(rows.where("doc_id = 3"))).distinct().collect())
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    kept = near_copies.one_of_each(rows.unionByName(rows.where("doc_id = 3")))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 9] and kept.columns == rows.columns
    assert near_copies.near_copy_classes(docs(spark, [])).count() == 0


def test_classes_of_a_template_family_equal_brute_force(spark):
    """Made-up letters from one template: pairs of them are alike, but no other two."""
    import pyarrow as pa

    words, texts = prose(5, 500).split(), []
    for k in range(60):
        first = [*words]
        first[8 * k:8 * k + 40] = prose(100 + k, 40).split()
        second, at = [*first], (8 * k + 240) % 460
        second[at:at + 36] = prose(200 + k, 36).split()
        texts += [" ".join(first), " ".join(second)]
    rows = docs(spark, texts)
    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    alike = near_copies.similarities(*(pa.array([texts[p[i]] for p in pairs]) for i in (0, 1)), near_copies.shingle_weights(rows)) >= near_copies.SIMILARITY
    classes = list(range(len(texts)))
    for (a, b), linked in zip(pairs, alike, strict=True):
        if linked:
            classes = [min(classes[a], classes[b]) if c in (classes[a], classes[b]) else c for c in classes]
    assert 40 < len(set(classes)) < len(texts)
    assert dict(near_copies.near_copy_classes(rows).collect()) == dict(enumerate(classes))


def test_different_texts_under_one_id_are_all_kept(spark):
    a, b = prose(1, 60), prose(2, 60)
    rows = spark.createDataFrame([(1, a), (1, b), (None, a), (None, prose(3, 60)), (None, prose(3, 60)), (1, a), (None, None), (2, b)], "doc_id long, text string")
    kept = near_copies.one_of_each(rows).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, prose(3, 60)), (None, None)], key=str)


def test_similarity_equals_brute_force():
    import pyarrow as pa

    texts = [prose(1, 30), prose(1, 30) + " more words", "a b c d e f a b c d e f", "a b c d e f", "one", ""]
    weights = np.linspace(1, 2, near_copies.COUNTERS).astype(np.float32)

    def bag(text):
        _, hashed, count = near_copies.shingles(pa.array([text]))
        return {int(h): c * float(weights[int(h) % near_copies.COUNTERS]) for h, c in zip(hashed, count)}

    pairs = [(a, b) for a in texts for b in texts]
    got = near_copies.similarities(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]), weights)
    for (a, b), value in zip(pairs, got):
        x, y = bag(a), bag(b)
        union = sum(max(x.get(h, 0), y.get(h, 0)) for h in x.keys() | y.keys())
        assert value == pytest.approx(sum(min(x[h], y[h]) for h in x.keys() & y.keys()) / union if union else 0)


def test_benchmark_passages_are_found(spark):
    items = [prose(s, 30) for s in (7, 8)]
    texts = [prose(3, 50) + " " + items[0].upper().replace(" ", ",\n") + " " + prose(4, 50), items[1], " ".join(items[0].split()[:12]) + " " + prose(5, 80), "", None, prose(6, 9)]
    benchmark = spark.createDataFrame([(0, items[0]), (1, items[1]), (1, items[1]), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontaminate.find_passages(docs(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(0, 0, 50), (1, 1, 0)}
    assert sorted(r.doc_id for r in decontaminate.without_passages(docs(spark, texts), benchmark).collect()) == [2, 3, 4, 5]
    assert decontaminate.find_passages(docs(spark, texts), benchmark.limit(0)).count() == 0


def test_passages_under_null_and_repeated_ids_are_dropped(spark):
    item, other = prose(7, 30), prose(8, 30)
    rows = spark.createDataFrame([(None, item), (None, other), (1, item), (1, other), (None, None)], "doc_id long, text string")
    kept = decontaminate.without_passages(rows, spark.createDataFrame([(0, item)], "item_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, other), (1, other), (None, None)], key=str)


def test_edited_passages_of_repeated_items_are_found(spark):
    item, start = prose(11, 50), prose(12, 40)
    shared = [f"{start} {prose(s, 20)}" for s in range(20, 25)]  # items with a common beginning
    items = [(i, item) for i in range(10)] + list(enumerate(shared, 10))
    edited = [" ".join([*t.split()[:25], "changed", *t.split()[26:]]) for t in (item, shared[0])]
    found = decontaminate.find_passages(docs(spark, edited), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, i) for i in range(10)} | {(1, 10)}


def test_no_passage_above_the_similarity_is_missed(spark):
    items = [prose(s, 100) for s in range(1000, 1400)]
    edited = [" ".join([*t.split()[:40], *["changed"] * 6, *t.split()[46:]]) for t in items]  # 86 of 106 shingles shared
    found = decontaminate.find_passages(docs(spark, edited), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(400)}


def test_surrogates_keep_kind_and_coreference(spark):
    texts = ["Ask anna.k5@mail.example.com or Anna.K5@mail.example.com", "call +1 (499) 555-6503, again 1-499-555-6503.", "card 4111 1111 1111 1111, order 2390409500648960", "host 192.168.17.4", "Mrs. Jane Miller and Dr. Miller", "", None, "plain 123 text"]
    rows = docs(spark, texts)
    new = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows, "key").collect()}
    first, second = re.findall(r"\S+@\S+", new[0])
    assert first.lower() == second.lower() != "anna.k5@mail.example.com" and second[0].isupper()
    a, b = re.findall(r"[+\d][\d ()-]{9,}\d", new[1])
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) != "14995556503"
    digits = [int(d) for d in re.search(r"card ([\d ]+),", new[2])[1].replace(" ", "")]
    assert sum(d if i % 2 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0 and "2390409500648960" in new[2] and "4111 1111" not in new[2]
    assert "192.168.17.4" not in new[3] and re.fullmatch(r"Mrs\. \w+a (\w+) and Dr\. \1", new[4]) and "Miller" not in new[4]
    assert (new[5], new[6], new[7]) == ("", None, "plain 123 text")


@pytest.mark.parametrize("start, end", [("", " 123"), ("", " 12/27"), ("", "-123"), ("", " 12 27 123"), ("123 ", ""), ("555-123-4567 ", " 4012 8888 8888 1881"), ("", " 555-123-4567")])
def test_cards_next_to_other_numbers_are_replaced(spark, start, end):
    text = f"{start}4111 1111 1111 1111{end}"
    new = surrogates.replace_personal_data(docs(spark, [text, "order 2390 4095 0064 8960"]), "key").orderBy("doc_id").collect()
    assert len(new[0].text) == len(text) and new[1].text == "order 2390 4095 0064 8960"
    assert not any(number in new[0].text for number in ("1111 1111", "8888 8888", "123-4567"))


def test_numbers_in_any_notation_are_replaced(spark):
    texts = ["+49 89 12 34 56 78", "+33 6 12 34 56 78", "555 123 4567", "1 555 123 4567", "(499) 555-6503", "555.123.4567", "+4989123456", "41 11 11 11 11 11 11 11"]
    plain = ["1 + 2 3 4", "+1 2 3 4", "12 34 56", "1 234 567"]
    new = [r.text for r in surrogates.replace_personal_data(docs(spark, texts + plain), "key").orderBy("doc_id").collect()]
    assert not set(texts) & set(new) and new[len(texts):] == plain
    assert [re.sub(r"\d", "0", t) for t in new] == [re.sub(r"\d", "0", t) for t in texts + plain]


def test_names_are_replaced_wherever_they_occur(spark):
    texts = ["Mrs. Jane Miller arrived. Later Jane Miller spoke; Miller's speech was Dr. Jane Miller's best.", "MR. JOHN SMITH and John Smith", "Mr. O'Neil met Anna"]
    new = [r.text for r in surrogates.replace_personal_data(docs(spark, texts), "key").orderBy("doc_id").collect()]
    first, last = re.match(r"Mrs\. (\w+) (\w+) arrived", new[0]).groups()
    assert new[0] == texts[0].replace("Jane", first).replace("Miller", last) and "Jane" != first and "Miller" != last
    man, family = re.search(r"and (\w+) (\w+)$", new[1]).groups()
    assert new[1] == f"MR. {man.upper()} {family.upper()} and {man} {family}" and man != "John" and family != "Smith"
    assert re.fullmatch(r"Mr\. \w+ met Anna", new[2])


def test_other_numbers_and_addresses_keep_their_format(spark):
    texts = ["id 123-45-6789", "account GB82 WEST 1234 5698 7654 32", "host 2001:db8::ff00:42:8329", "tel 020 7946 0958", "version 1.2.3.4 at 12:30:45, code AB12 CDEF 1234 5678"]
    new = [r.text for r in surrogates.replace_personal_data(docs(spark, texts), "key").orderBy("doc_id").collect()]
    assert all(a != b for a, b in zip(texts[:4], new)) and new[4] == texts[4]
    shape = lambda t: re.sub(r"[0-9a-f]", "0", t)
    assert [shape(t) for t in new] == [shape(t) for t in texts]
    account = new[1].split(" ", 1)[1].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_hints_hold_for_all_texts_with_a_sign_of_personal_data(spark):
    pick, hexadecimal = random.Random(8), "[0-9A-Fa-f]"
    signs = rf"@|\d{{3}}|\d\.\d|\+\d|\d(?:[ -]?\d){{12}}|::|(?:{hexadecimal}{{1,4}}:){{7}}|{surrogates.TITLE} \p{{Lu}}"
    kinds = ["1 -.+a", "1 -", "1af:g", ["Mr", "Mrs", "MRS", "Sr", "Г-н", "Monsieur", ".", " ", " ", "A", "a", "É", "\U00010400", "\n"], "a@: 1"]
    texts = ["".join(pick.choices(kind, k=pick.randint(1, 40))) for kind in kinds for _ in range(600)]
    texts += ["1 2-3 4 5 6 7 8 9 0 1 2 3", "1 2 3 4 5 6 7 8 9 0 1 2", "g1:2:3:4:5:6:7:", "1:2:3:4:5:6:", ":1:2:3:4:5:6:7", "xMonsieur. \U00010400", *ODD]
    rows = docs(spark, texts).select("text", F.expr(surrogates._has_hint("text")).alias("hint"), F.col("text").rlike(signs).alias("sign")).collect()
    assert [r.text for r in rows if r.hint != r.sign] == []
    assert all(0 < sum(r.sign for r in rows[i:i + 600]) < 600 for i in range(0, 3000, 600))


def test_columns_of_any_name_stay_when_surrogates_collide(spark):
    texts = [f"{c}{d}@x.org" for c in "abcdefgh" for d in range(10)]  # made up; so short that some surrogates are taken
    rows = docs(spark, texts).withColumns({"_attempts": F.lit(1), "_moved_id": F.lit(2), "leak": F.lit(3)})
    new = surrogates.replace_personal_data(rows, "key")
    assert new.columns == rows.columns and len({r.text for r in new.collect()} - set(texts)) == 80
    item = spark.createDataFrame([(0, prose(7, 30))], "item_id long, text string")
    assert decontaminate.without_passages(rows, item).columns == rows.columns
    assert surrogates.replace_personal_data(rows.limit(0), "key").count() == 0


def test_colliding_surrogates_move_on(spark):
    # 300 addresses of one letter and one digit have only 260 surrogates of their own shape at best.
    atoms = spark.createDataFrame([(f"email:{c}{d}@x.org",) for c in "abcdefgh" for d in range(5)], "atom string")
    moved = surrogates.taken_attempts(atoms, "key")
    final = atoms.join(moved, "atom", "left").select("atom", F.coalesce("attempt", F.lit(0)).alias("attempt"))
    named = final.select(F.expr(surrogates._surrogate("atom", "key", "attempt")).alias("to")).collect()
    assert len({r.to for r in named}) == 40 and not {f"email:{r.to}" for r in named} & {r.atom for r in atoms.collect()}


def test_quality_is_learnt_from_labels(spark):
    good = [prose(s, 60).capitalize() + "." for s in range(150)]
    bad = [prose(s, 60).upper().replace(" ", "!! ") for s in range(150, 300)]
    rows = docs(spark, good + bad + ["", None])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(5, None)], "doc_id long, quality int")
    scored = quality.score_quality(rows, quality.train_quality(rows, labels)).where(quality.held_out(F.col("doc_id")) | (F.col("doc_id") >= 300)).collect()
    assert all((r.score >= 0.3) == (r.doc_id < 150) for r in scored if r.doc_id < 300)
    assert len({r.score for r in scored if r.doc_id >= 300}) <= 1
    untrained = quality.score_quality(rows, quality.train_quality(rows, labels.limit(0)))
    assert {r.score for r in untrained.collect()} == {0.5}
