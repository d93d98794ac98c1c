from reelstats.llm.contamination import find_contamination, without_contamination
from tests.llm.helpers import documents, with_clashing_columns

ITEM = "A train leaves at 9 and Alice drives 120 km in 3 hours before Alice meets Bob near the old river bridge again."
CHANGED = ITEM.replace("120", "75").replace("3", "4").replace("Alice", "Dora").replace("Bob", "Emil")
MIXED = CHANGED.replace("Dora meets", "Fred meets")


def test_copies_and_new_parameters_are_found(spark):
    filler = " ".join(f"filler{i}" for i in range(50))
    texts = [f"{filler}. {ITEM} {filler}", f"{filler}. {CHANGED} {filler}", f"{filler} {filler}", None, "", "river bridge again", ITEM.upper(), MIXED]
    docs = with_clashing_columns(documents(spark, texts))
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (None, ITEM), (4, "two words"), (5, "one short item of six"), (1, ITEM)], "item_id long, text string")
    found = {(r.row_id, r.item_id): r.changed for r in find_contamination(docs, items).collect()}
    assert found[(0, 1)] is False and found[(1, 1)] is True and found[(6, 1)] is False
    assert not {row for row, _ in found} & {2, 3, 4, 5}
    assert (7, 1) not in found  # one name of the item stands for two people
    kept = without_contamination(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(8)) - {row for row, _ in found}


def test_short_items_match_whole_and_empty_tables_work(spark):
    docs = documents(spark, ["before one short item of six after", "one short item"])
    items = spark.createDataFrame([(5, "one short item of six")], "item_id long, text string")
    assert [(r.row_id, r.item_id) for r in find_contamination(docs, items).collect()] == [(0, 5)]
    assert find_contamination(docs, items.limit(0)).count() == 0
    assert without_contamination(docs.limit(0), items).count() == 0


def test_copies_are_found_whatever_their_words_are_taken_for(spark):
    """Mostly numbers, a first word that looks like a name after a list number, and other capitals."""
    questions = ["What is 17 + 25 + 8 + 4?", "What is the capital of France?", ITEM]
    docs = documents(spark, [f"1) {questions[0]}", f"1) {questions[1]}", questions[1].upper(), ITEM.lower(), "What is 3 + 5?", "1) What is the capital"])
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = {(r.row_id, r.item_id, r.share, r.changed) for r in find_contamination(docs, items).collect()}
    assert found == {(0, 0, 1, False), (1, 1, 1, False), (2, 1, 1, False), (3, 2, 1, False)}


def test_changed_numbers_count_among_the_windows_with_a_template(spark):
    item = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 and then write down the whole sum of them"
    docs = documents(spark, [item.replace("17", "71").replace("16", "61").replace("15", "51").replace("10", "99").replace("7 8", "70 80")])
    found = find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.row_id, r.changed) for r in found] == [(0, True)]


def test_questions_without_spaces_are_found(spark):
    """A Chinese and a Thai question (both made up): exact copies, one with another number, and texts that share a few characters."""
    chinese, thai = "小明有3个苹果，又买了12个，他现在一共有多少个苹果？", "รถไฟออกจากสถานีเวลาเก้าโมงและถึงปลายทางเมื่อใด"
    texts = [f"前面的文字没有关系。{chinese}后面也没有关系。", f"前面的文字{chinese.replace('12', '45')}", f"ก่อนหน้า{thai}ต่อมา", "小明有一个朋友，他现在很高兴。", "English only"]
    items = spark.createDataFrame([(1, chinese), (2, thai)], "item_id long, text string")
    found = {(r.row_id, r.item_id): r.changed for r in find_contamination(documents(spark, texts), items).collect()}
    assert found == {(0, 1): False, (1, 1): True, (2, 2): False}


def test_items_of_few_words_match_as_whole_sentences(spark):
    texts = ["Easy. WHAT is 3 + 5? Eight", "what is 3 + 5", "What is 3 + 6?", "So what is 3 + 5 then?", "多少？", "有多少人"]
    items = spark.createDataFrame([(1, "What is 3 + 5?"), (2, "多少？"), (3, "?")], "item_id long, text string")
    assert {(r.row_id, r.item_id) for r in find_contamination(documents(spark, texts), items).collect()} == {(0, 1), (1, 1), (4, 2)}
