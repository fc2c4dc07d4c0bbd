import random
from itertools import pairwise, product

import numpy as np
import pytest

from moodtape.llm.crf import ChainModel, fit_chain_model
from moodtape.llm.html_blocks import extract_leaf_blocks
from moodtape.llm.html_extraction import (
    AFTER,
    BEFORE,
    BETWEEN,
    MAIN,
    infer_block_states,
    extract_main_text,
    load_extractor,
    save_extractor,
    train_extractor,
)
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns

LABELLED_SCHEMA = "html string, main_text string"


def page(seed: int, paragraphs: int = 0) -> tuple[str, str]:
    """Generate a synthetic HTML page and its expected main text."""
    rng = random.Random(seed)

    def random_text(max_words: int) -> str:
        return generate_text(rng.getrandbits(32), rng.randint(2, max_words)) + "."

    def section(name: str, inner_html: str) -> str:
        use_semantic_tag = name in ("nav", "article", "aside", "footer") and seed % 2
        return (
            f"<{name}>{inner_html}</{name}>"
            if use_semantic_tag
            else f'<div class="{name}">{inner_html}</div>'
        )

    def optional_section(name: str) -> str:
        return section(name, f"<p>{random_text(60)}</p>") if rng.random() < 0.4 else ""

    title = random_text(6)
    body_texts = [random_text(60) for _ in range(paragraphs or rng.randint(1, 6))]
    article = f"<h1>{title}</h1>" + "".join(
        f"<p>{paragraph}</p>{optional_section('ad')}" for paragraph in body_texts
    )
    before = section("nav", f"<a href=/>{random_text(3)}</a>") + optional_section(
        "cookie"
    )
    after = (
        optional_section("comments")
        + optional_section("aside")
        + optional_section("footer")
    )
    markup = f"<title>{title}</title>{before}{section('article', article)}{after}"
    return markup, " ".join([title, *body_texts])


@pytest.fixture(scope="module")
def model(spark) -> ChainModel:
    rows = [
        *map(page, range(60)),
        (None, None),
        ("", ""),
        ("<p>a</p>", "not on the page"),
    ]
    return train_extractor(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    )


def run_extraction(spark, rows: list[tuple], model: ChainModel):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return extract_main_text(with_conflicting_columns(pages_df), model)


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<p> a\n <b>b</b>c<br>d <p>e", ["a bc d", "e"]),
        ("x<div>y</div>z<hr>w", ["x", "y", "z", "w"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &nosuch;",
            ["<p> &amp; ééé &nosuch;"],
        ),
        ('<script>"</p><p>no"</script><STYLE>p{}</Style >yes<!-- <p>no -->', ["yes"]),
        ("<p title=\"a > b\" x='>'>1 < 2 <3", ["1 < 2 <3"]),
        (
            "<!DOCTYPE html><?xml?><title>no</title></div></p>yes<svg/>!<svg>no</svg>",
            ["yes!"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<script>never closed", ["a"]),
        ('a<p class="cut off', ["a"]),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["� A"]),
    ],
    ids=range(10),
)
def test_extracts_leaf_blocks(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


def test_blocks_include_ancestor_and_link_features():
    menu_block, text_block = extract_leaf_blocks(
        '<div id="topNav"><p><a href=/>Home</div><article><p>Plain text.'
    )
    assert {"within=menu", "links=3", "tag=p", "parent=div"} <= set(menu_block.features)
    assert {"within=content", "links=0", "sentence=True"} <= set(text_block.features)
    assert "within=menu" not in text_block.features


def test_labels_prefer_headline_over_duplicate_menu_text():
    texts = ["Big", "news", "Big news", "Big news", "Buy!", "It rained.", "Bye"]
    expected = [BEFORE, BEFORE, BEFORE, MAIN, BETWEEN, MAIN, AFTER]
    assert infer_block_states(texts, "Big news\nIt rained.") == expected
    assert infer_block_states(texts, "It rain") is None


def path_score(model: ChainModel, chain: list, states: tuple) -> float:
    feature_states = [
        (name, state) for features, state in zip(chain, states) for name in features
    ]
    emission_score = sum(
        model.weights[model.features[name], state] for name, state in feature_states
    )
    return emission_score + sum(
        model.transitions[step] for step in pairwise([-1, *states, -1])
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    model = ChainModel(
        {"a": 0, "b": 1, "c": 2}, rng.normal(size=(3, 3)), rng.normal(size=(4, 4))
    )
    chains = [
        [tuple(rng.choice(list("abc"), 2, replace=False)) for _ in range(n % 6)]
        for n in range(30)
    ]
    predicted_states = iter(model.viterbi(chains).tolist())
    for chain in chains:
        best_score = max(
            path_score(model, chain, path)
            for path in product(range(3), repeat=len(chain))
        )
        assert path_score(
            model, chain, [next(predicted_states) for _ in chain]
        ) == pytest.approx(best_score)


def test_fit_maximises_penalised_likelihood():
    chains = [[("a",), ("b",), ("a", "b")], [("b",)], [("a",), ("a",)]]
    states = [(0, 1, 1), (0,), (0, 1)]

    def objective(model: ChainModel) -> float:
        value = -0.3 / 2 * ((model.weights**2).sum() + (model.transitions**2).sum())
        for chain, true_states in zip(chains, states):
            scores = [
                path_score(model, chain, path)
                for path in product((0, 1), repeat=len(chain))
            ]
            value += path_score(model, chain, true_states) - np.logaddexp.reduce(scores)
        return value

    fitted = fit_chain_model(chains, states, 2, penalty=0.3)
    rng = np.random.default_rng(0)
    for _ in range(50):
        perturbed_params = (
            param + rng.normal(0, 0.01, param.shape)
            for param in (fitted.weights, fitted.transitions)
        )
        assert objective(ChainModel(fitted.features, *perturbed_params)) < objective(
            fitted
        )


def test_saved_model_extracts_exact_text_from_held_out_pages(spark, model, tmp_path):
    save_extractor(spark, model, f"{tmp_path}/model")
    pages = {seed: page(seed) for seed in range(100, 200)}
    rows = [(seed, "u", markup) for seed, (markup, _) in pages.items()]
    results = run_extraction(
        spark, rows, load_extractor(spark, f"{tmp_path}/model")
    ).collect()
    assert sum(row.text == pages[row.page_id][1] for row in results) >= 98


def test_handles_edge_case_rows(spark, model):
    (markup, main_text), (long_markup, long_main_text) = page(301), page(
        303, paragraphs=3000
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", markup)] * 2,
        (4, "u", long_markup),
    ]
    rows += [(5, "u", "<div>" * 50_000 + "</p>" * 50_000), (6, "u", "<a x='" * 20_000)]
    texts = ["", "", main_text, main_text, long_main_text, "", ""]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert to_multiset(run_extraction(spark, rows, model)) == to_multiset(expected)


def test_handles_empty_tables(spark, model):
    assert run_extraction(spark, [], model).collect() == []
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(spark.createDataFrame([], LABELLED_SCHEMA))


def test_splits_hidden_inline_ad_and_custom_elements_into_separate_blocks():
    markup = """<p>One <span hidden>un<span>seen</span> still</span> two <span class=comment>3</span>
        <img class=ad>four<video>No player.</video></p><site-footer>Legal</site-footer>
        <p>Five <ins class=adsbygoogle>Buy<p>Six"""
    actual = [
        (block.text, *(name for name in block.features if name.startswith("within=")))
        for block in extract_leaf_blocks(markup)
    ]
    assert actual == [
        ("One",),
        *((text, "within=hidden") for text in ("un", "seen", "still")),
        ("two 3 four",),
        ("Legal", "within=footer"),
        ("Five",),
        ("Buy", "within=advert"),
        ("Six",),
    ]
