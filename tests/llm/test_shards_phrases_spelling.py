"""Shards, collocations and spelling variants against plain Python versions of the same rules."""

import random
import re
import uuid
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stratalake.llm.collocations import phrase_collocations
from stratalake.llm.sharding import write_shuffled_shards
from stratalake.llm.spelling import near_words, spelling_variants, word_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, inside=80, most=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + n] for p, longer in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * longer >= inside * found[p[i:i + n]]}
        scored = []
        for p, a in phrases.items():
            if p not in hidden:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def plain_counts(rows, slips, shortest=5, least=3):
    counts = Counter()
    for id, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{id}:{word}".encode())
            cut = h % len(word) if h % slips == 0 else len(word)
            counts[word[:cut] + word[cut + 1:]] += 1
    return {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    out = []
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: f for w, found in near.items() if found and counts[f := min(found, key=lambda v: (-counts[v], v))] >= 2 * counts[w]}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return sorted(out)


def made_up_rows(seed=5):
    """Texts of made-up words, with repeated phrases, misspellings and odd rows."""
    draw = random.Random(seed)
    stems = ["Harbour", "lantern", "éclair", "winter", "ñandú", "colour", "marble", "x", "Ångström", "d'or", "naïve×"]
    rows = []
    for i in range(300):
        words = []
        while len(words) < draw.choice([0, 3, 40, 80]):
            word = draw.choice(stems)
            if draw.random() < 0.2:
                cut = draw.randrange(len(word))
                word = word[:cut] + draw.choice(["", "q", "é"]) + word[cut + 1:]
            words += [word] if draw.random() < 0.7 else ["New", "harbour", "light", "house"]
        gaps = [draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "  "]) for _ in words]
        rows.append((i, "".join(w + g for w, g in zip(words, gaps)), draw.choice(["en", "fr", None])))
    rows += [(1000, None, "en"), (1001, "", None), (1002, "lighthouse " * 3000, "de"), (1003, "new " + "a" * 20000, "en")]
    return rows + rows[:20]


SCHEMA = "doc_id bigint, text string, lang string"


def test_collocations_equal_plain_counting(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("phrase", F.lit("clash")).withColumn("n", F.lit(1)).repartition(5)
    for least, inside, most in [(5, 80, 2000), (30, 80, 7), (20, 40, 50)]:
        got = sorted(map(tuple, phrase_collocations(docs, least=least, inside=inside, most=most).collect()))
        assert got == plain_collocations(rows, least, inside, most)
        assert got


def test_collocations_of_no_rows_and_no_phrases(spark):
    assert phrase_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrase_collocations(spark.createDataFrame([(1, "one two. three", "en"), (2, None, None)], SCHEMA)).collect() == []


def test_phrases_in_several_tries(spark, monkeypatch):
    rows = made_up_rows(6)
    monkeypatch.setattr("stratalake.llm.collocations.TRIE_PHRASES", 100)
    got = phrase_collocations(spark.createDataFrame(rows, SCHEMA), least=5).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 5)


def test_phrases_are_counted_in_one_pass_however_many_there_are(spark, monkeypatch, tmp_path):
    """Each reading of the only partition leaves a file."""
    rows = made_up_rows(6)
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)

    def noted(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        yield from batches

    readings = []
    for phrases in (100, 400_000):
        monkeypatch.setattr("stratalake.llm.collocations.TRIE_PHRASES", phrases)
        before = len(list(tmp_path.iterdir()))
        assert phrase_collocations(docs.mapInArrow(noted, SCHEMA), least=5).count()
        readings.append(len(list(tmp_path.iterdir())) - before)
    assert readings == [3, 3]


def test_spelling_variants_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("word", F.lit("clash")).repartition(5)
    counts = word_counts(docs, slips=7)
    assert {r.word: r.n for r in counts.collect()} == plain_counts(rows, 7)
    got = spelling_variants(counts).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, got)) == plain_variants(plain_counts(rows, 7))


def test_near_words_with_any_number_of_symbols(spark):
    draw = random.Random(1)
    words = {"".join(draw.choices("abcdé", k=draw.randint(1, 6))) for _ in range(300)} | {"a" * 3000, "a" * 3001}
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n bigint")
    want = sorted((a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and one_edit(a, b))
    for symbols in (1, 4):
        assert sorted((r.word, r.near) for r in near_words(table, symbols).collect()) == want


def test_tables_of_words_are_not_broadcast(spark):
    words = spark.createDataFrame([("harbour", 9), ("harbor", 3), ("lantern", 5)], "word string, n bigint")
    for table in (near_words(words), spelling_variants(words)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_variants_of_no_words(spark):
    assert spelling_variants(word_counts(spark.createDataFrame([], SCHEMA))).collect() == []


def test_shards_hold_every_record_once_in_random_order(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else f"text {i} " * (i % 40), "en") for i in range(3000)]
    rows += [(7, "a copy", "en")] * 1500 + [(None, "no id", None)] * 1500
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("slot", F.lit("clash")).repartition(6)
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    shards = write_shuffled_shards(docs, str(tmp_path / "a"), 7, bucket_mb=1)
    got = shards.collect()
    assert Counter((r.doc_id, r.text, r.lang) for r in got) == Counter(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ids = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.doc_id not in (None, 7)]
    neighbours = sum(abs(a - b) == 1 for a, b in zip(ids, ids[1:]))
    assert neighbours < 30
    again = write_shuffled_shards(docs, str(tmp_path / "b"), 7, bucket_mb=1)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, got))


def test_shard_files_keep_the_order_of_slots_over_many_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("stratalake.llm.sharding.MB", 2000)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    shards = write_shuffled_shards(docs, str(tmp_path / "c"), 3, bucket_mb=1)
    rows = shards.select("shard", "slot", F.input_file_name().alias("file")).collect()
    assert len({r.file for r in rows}) > 3
    for shard in range(3):
        by_file = defaultdict(list)
        for r in rows:
            if r.shard == shard:
                by_file[r.file].append(r.slot)
        assert [s for f in sorted(by_file) for s in by_file[f]] == list(range(sum(map(len, by_file.values()))))


def test_no_shards_of_no_records(spark, tmp_path):
    shards = write_shuffled_shards(spark.createDataFrame([], SCHEMA), str(tmp_path / "d"), 4)
    assert shards.collect() == [] and shards.columns == ["doc_id", "text", "lang", "shard", "slot"]
