import random

from geotally.llm import decontamination as dc
from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, table

ITEMS = [
    "A baker named Anna sells 12 loaves at 3 euros each and then gives Anna's friend Peter 4 loaves. "
    "How much does the baker earn in total after that?",
    "The quick river runs past seven hills before it turns north and meets the sea near an old port.",
    "too short here", "", None]
#: The first item again with other names and figures, once consistent and once not.
RETOLD = ("A baker named Maria sells 25 loaves at 7 euros each and then gives Maria's friend Juan 9 "
          "loaves. How much does the baker earn in total after that?")


def found(spark, texts, benchmark=None):
    docs = table(spark, texts).selectExpr("*", "1 as id", "2 as item", "3 as window")
    items = benchmark or spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, items).collect()}


def test_exact_changed_and_retold_items_are_found(spark):
    texts = [f"{prose(1, 50)} {ITEMS[0]} {prose(2, 50)}", ITEMS[1].upper(), RETOLD,
             ITEMS[1].replace("seven", "nine"), " ".join(ITEMS[1].split()[:9]), prose(3, 300),
             "It was too short here too.", *ODD_TEXTS]
    assert found(spark, texts) == {(0, 0), (1, 1), (2, 0), (3, 1), (6, 2)}


def test_values_must_be_bound_consistently(spark):
    item = "Then 5 plus 5 plus 5 plus 5 plus 5 plus 5 makes a sum"
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    other = "Then 1 plus 2 plus 3 plus 4 plus 6 plus 7 makes a sum"
    assert found(spark, [item, item.replace("5", "8"), other], benchmark) == {(0, 0), (1, 0)}


def test_one_consistent_occurrence_is_enough(spark):
    """Copies of items with many values, and a copy beside versions with other values."""
    items = ["What is the next number in the sequence 2, 4, 8, 16, 32, 64",
             "Then 5 plus 6 plus 7 plus 8 plus 9 plus 10 makes a sum",
             "A shop sells 12 pens for 30 euros and then 7 more pens for 20 euros to one school"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    others = [items[2].translate(str.maketrans("1237", digits)) for digits in ("4568", "6894")]
    longer = items[2].replace("and then", "and then rather quickly")
    texts = [items[0], f"{prose(1, 40)} {items[1]}", ". ".join([others[0], items[2], others[1]]),
             ". ".join([others[0], longer, others[1]])]
    assert found(spark, texts, benchmark) == {(0, 0), (1, 1), (2, 2), (3, 2)}


def test_names_that_start_a_sentence_may_change(spark):
    item = "Anna has 3 pens. Ben has 5 pens. Cara has 7 pens. How many pens do they have in total?"
    retold = item.replace("Anna", "Maria").replace("Ben", "Juan").replace("Cara", "Lena")
    texts = [retold, f"{prose(1, 30)}. {retold} {prose(2, 30)}", item.lower(), f"so {item}",
             retold.replace("pens", "cups")]
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert found(spark, texts, benchmark) == {(0, 0), (1, 0), (2, 0), (3, 0)}


def test_short_items_are_found_whole_and_word_for_word(spark):
    items = ["Name 3 rivers", "42", "Largest lake?", "12 km"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["first name 3 rivers, please", "Name 4 rivers", "about 42.", "the largest blue lake", "it is 12km away",
             "13 km", "LARGEST LAKE"]
    assert found(spark, texts, benchmark) == {(0, 0), (2, 1), (4, 3), (6, 2)}


def test_scripts_without_spaces(spark):
    items = ["日本で一番高い山は何ですか", "中国的首都是哪个城市", "ประเทศไทยมีกี่จังหวัด"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"問題：{items[0]}？答えは富士山です。", f"intro {items[1]} outro", "中国的城市很多", f"x {items[2]}",
             "日本の山は高いです"]
    assert found(spark, texts, benchmark) == {(0, 0), (1, 1), (3, 2)}


def test_units_written_together_with_their_number(spark):
    item = "A bag of 5 kg of rice is carried over 30 km to the market by two people"
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert found(spark, [item.replace("5 kg", "5kg").replace("30 km", "30km"), item.replace("5 kg", "7kg")],
                 benchmark) == {(0, 0), (1, 0)}


def test_items_of_numbers_alone(spark):
    """No word of such an item can be a clue."""
    benchmark = spark.createDataFrame([(0, "3 1 4 1 5 9 2 6")], "item_id long, text string")
    assert found(spark, ["so 3 1 4 1 5 9 2 6 it is", "no numbers here at all"], benchmark) == {(0, 0)}


def test_coverage_equals_brute_force(spark):
    """Random texts and items of few words, with parts of items copied into texts."""
    draw = random.Random(7)
    spell = lambda count: [draw.choice("red blue green gold pink grey teal lime".split()) for _ in range(count)]
    items = [spell(draw.randint(1, 30)) for _ in range(40)]
    texts = []
    for item in items * 3:
        part = list(item)
        for _ in range(draw.randint(0, 3)):
            part[draw.randrange(len(part))] = draw.choice(["red", "other"])
        texts.append(spell(draw.randint(0, 20)) + part[draw.randint(0, 2):] + spell(5))
    want = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            size = min(5, len(item))
            runs = {tuple(text[at:at + size]) for at in range(len(text) - size + 1)}
            covered = {at + k for at in range(len(item) - size + 1) if tuple(item[at:at + size]) in runs
                       for k in range(size)}
            if len(covered) >= 0.8 * len(item):
                want.add((t, i))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert found(spark, [" ".join(t) for t in texts], benchmark) == want and len(want) > 60


def test_leaked_documents_without_an_id_go(spark):
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    rows = [(None, RETOLD), (None, "fine"), (None, None), (3, RETOLD), (3, "fine, too")]
    left = dc.drop_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(left.collect(), key=str) == sorted([(None, "fine"), (None, None), (3, "fine, too")], key=str)


def test_leaked_documents_go(spark):
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    docs = table(spark, [RETOLD, None, "fine"])
    left = dc.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2]


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert found(spark, ["some words that are long enough"], items) == set()
    assert dc.find_leaks(spark.createDataFrame([], SCHEMA), items).count() == 0
