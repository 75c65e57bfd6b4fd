"""Near-duplicate texts and vectors, repeated passages and benchmark questions."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm.components import components, spanning_links
from feedlens.llm.decontaminate import benchmark_matches
from feedlens.llm.linededup import remove_repeated_passages
from feedlens.llm.neardup import near_duplicates
from feedlens.llm.store import stored
from feedlens.llm.vectordup import similar_vectors


def sentences(rng, n):
    """Made-up sentences of six invented words each."""
    return ["".join(rng.choice("abcdefghij") for _ in range(6)).capitalize() + " " + " ".join(
        "".join(rng.choice("klmnopqrst") for _ in range(rng.randint(2, 7))) for _ in range(5)) + "."
        for _ in range(n)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a] = root[b]
                    changed = True
    return root


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for family in range(6):
        base = " ".join(sentences(rng, 12)).split()
        for copy in range(14):
            words = list(base)
            for _ in range(copy % 7):
                words[rng.randrange(len(words))] = f"changed{rng.randrange(10 ** 6)}"
            texts[100 * family + copy] = " ".join(words)
    texts |= {900: None, 901: "", 902: " \n", 903: "One two", 904: "one TWO", 905: "one two three"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc long, text string, id string")
    got = {r.id: r for r in near_duplicates(docs, "doc", "text").collect()}
    sets = {i: shingles(t) for i, t in texts.items()}
    want = groups(list(texts), lambda a, b: bool(sets[a]) and (
        100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in texts}


def test_near_duplicates_of_repeated_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "q")],
                                 "id long, text string")
    rows = near_duplicates(docs, "id", "text").collect()
    assert sorted((r.id is None, r.component_id) for r in rows if r.n_shingles == 2) == [
        (False, 1), (False, 1), (True, 1)]
    assert near_duplicates(docs.limit(0), "id", "text").count() == 0


def test_components_of_a_chain_and_spanning_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (60, 60), (None, 1)],
                                  "a long, b long")
    found = {r.node: r.root for r in components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 41)} | {51: 50}
    linked = np.zeros((5, 5), dtype=bool)
    linked[1, 3] = linked[3, 1] = linked[3, 4] = linked[4, 3] = True
    assert {tuple(sorted(p)) for p in spanning_links(linked).T.tolist()} == {(1, 3), (3, 4)}


def test_vector_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for family in range(5):
        base = rng.standard_normal(16)
        for copy in range(12):
            near = base + rng.standard_normal(16) * (0.0 if copy < 3 else 0.25)
            rows.append((len(rows), [float(x) for x in near], family % 2))
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None),
             (904, [None] * 16, 0), (905, [1.0], 0), (906, [2.0], 0), (907, [], 0)]
    table = spark.createDataFrame(rows, "vec long, v array<double>, label int")
    got = {r.id: (r.n_links, r.component_id) for r in similar_vectors(table, "vec", "v", "label").collect()}

    def linked(a, b):
        (_, x, p), (_, y, q) = by_id[a], by_id[b]
        if p is None or p != q or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.array(x), np.array(y)
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(size > 0 and x @ y / size >= 0.93)

    by_id = {r[0]: r for r in rows}
    root = groups(list(by_id), linked)
    assert got == {i: (sum(linked(i, j) for j in by_id if j != i), root[i]) for i in by_id}


def test_repeated_passages_go_from_all_but_the_first_text(spark):
    rng = random.Random(8)
    passage = " ".join(sentences(rng, 12))
    own = [" ".join(sentences(rng, 8)) for _ in range(4)]
    texts = [own[0] + "\n" + passage + "\n" + own[1], own[2] + " " + passage, own[3], None, "", "Er. Er. Er."]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc long, text string, removed int")
    got = {r.id: r for r in remove_repeated_passages(docs, "doc", "text").collect()}
    assert [got[i].text for i in (0, 2, 3, 4, 5)] == [texts[i] for i in (0, 2, 3, 4, 5)]
    assert got[1].removed_lines >= 8 and own[2][:200] in got[1].text
    assert got[1].record.removed == 7
    assert remove_repeated_passages(docs.limit(0), "doc", "text").count() == 0


def test_repeated_passages_of_any_length_go_whole(spark):
    rng = random.Random(9)
    texts, want = [], []
    for many in (1, 2, 3, 5, 12):
        for end in (" ", "\n", "\n\n"):
            passage = end.join(sentences(rng, many)).replace(".", " and so it went on and on.")
            before, after, other = (" ".join(sentences(rng, 3)) for _ in range(3))
            texts += [passage + end + other, before + "\n" + passage + " " + after]
            want += [texts[-2], before + "\n" + after]
    loop = "Round and round it goes again. " * 6
    docs = spark.createDataFrame(list(enumerate([*texts, loop])), "id long, text string")
    got = {r.id: r.text for r in remove_repeated_passages(docs, "id", "text").collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert got[len(texts)] == loop[:len(loop) // 3]


def test_repeated_lists_of_short_lines_go_whole(spark):
    rng = random.Random(10)
    words = [w.strip(".") for w in " ".join(sentences(rng, 20)).split()]
    lists = ["\n".join(" ".join(words[i:i + many]) for i in range(0, 60, many)) + "\n" for many in (1, 2, 3, 4)]
    few = "Home\nNews\nSport\n"
    own = [" ".join(sentences(rng, 3)) + "\n" for _ in range(10)]
    texts = [*lists, *(own[i] + x + own[i + 4] for i, x in enumerate(lists)), own[8] + few, own[9] + few]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.text for r in remove_repeated_passages(docs, "id", "text").collect()}
    assert [got[i] for i in range(10)] == [*lists, *(own[i] + own[i + 4] for i in range(4)), *texts[8:]]


def test_texts_are_shuffled_once_after_their_passages_are_known(spark):
    docs = spark.createDataFrame([(1, "One. Two."), (2, "Three.")], "id long, text string")
    plan = remove_repeated_passages(docs, "id", "text")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "Aggregate" not in plan


def test_stored_tables_leave_no_shuffle_files(spark):
    def files():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in blocks.mkString(" ").split() if "/shuffle_" in name}

    before, setting = files(), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    table = stored(spark.range(1000).groupBy("id").count(), "counts")
    for _ in range(50):
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting
    assert table.count() == 1000


def test_questions_are_found_with_other_values_if_they_change_alike(spark):
    item = ("A farmer called Anna sells 12 apples to Peter every day and Anna keeps 30 kg of pears for the "
            "winter market while Peter eats 12 apples on the long way home")
    changed = item.replace("Anna", "Maria").replace("12", "15").replace("30 kg", "8 lb")
    uneven = item.replace("12 apples to", "15 apples to").replace("called Anna", "called Maria")
    docs = spark.createDataFrame(
        [(1, "Some words before. " + item + " and after"), (2, "Once more: " + changed), (3, uneven),
         (4, "nothing of the kind is to be found here"), (5, None), (6, ""), (None, item)],
        "id long, text string")
    items = spark.createDataFrame([(9, item), (10, None), (11, " ")], "id long, text string")
    got = {r.id: r for r in benchmark_matches(docs, items, "id", "text", "id", "text").collect()}
    assert set(got) == {1, 2, None} and {r.item for r in got.values()} == {9}
    assert got[1].changed == 0 and got[2].changed == 4
    assert benchmark_matches(docs, items.limit(0), "id", "text", "id", "text").count() == 0


def test_questions_are_found_with_words_put_in_or_left_out(spark):
    item = ("A farmer called Anna sells 12 apples to Peter every day and Anna keeps 30 kg of pears for the "
            "winter market while Peter eats 12 apples on the long way home")
    more, less = item.replace("and Anna", "and then Anna"), item.replace("every day", "daily")
    changed = more.replace("Anna", "Maria").replace("12", "15")
    uneven = changed.replace("eats 15", "eats 16")
    docs = spark.createDataFrame([(1, more), (2, less), (3, changed), (4, uneven), (5, less + ". So " + changed)],
                                 "id long, text string")
    items = spark.createDataFrame([(9, item)], "id long, text string")
    got = {r.id: r.changed for r in benchmark_matches(docs, items, "id", "text", "id", "text").collect()}
    assert set(got) == {1, 2, 3, 5} and (got[1], got[2], got[3]) == (0, 0, 2)


def test_results_do_not_depend_on_partitions(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    once = near_duplicates(docs, "doc_id", "text").select("id", "component_id")
    again = near_duplicates(docs.repartition(7, F.hash("text")), "doc_id", "text").select("id", "component_id")
    assert sorted(once.collect()) == sorted(again.collect())


def test_short_questions_that_begin_with_names_are_found_with_other_values(spark):
    item = "Tom has 5 apples. Tom eats 2 of them. How many apples does Tom have left?"
    told = ["Anna has 9 apples. Anna eats 4 of them. How many apples does Anna have left?",
            "So: Tom has 5 apples. Tom eats 2 of them. How many apples does Tom have left? He said three.",
            "Anna has 9 apples. Peter eats 4 of them. How many apples does Karl have left?",
            "Anna has 9 brothers. Anna likes 4 of them. How many friends does Anna have here?"]
    docs = spark.createDataFrame(list(enumerate([*told, told[0]])), "id long, text string")
    items = spark.createDataFrame([(9, item)], "id long, text string")
    got = {r.id: r.changed for r in benchmark_matches(docs, items, "id", "text", "id", "text").collect()}
    assert got == {0: 3, 1: 0, 4: 3}
