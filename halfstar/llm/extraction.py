"""Extract article text from web pages by classifying DOM nodes with gradient-boosted trees.

The model scores how likely each node is to contain article text. Decoding then selects the
highest-scoring set of nodes in which every selected node has a selected parent and every selected
element has a selected child.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import build_list_array, map_rows_in_arrow, slice_batches
from halfstar.llm.corpus import sanitize_text
from halfstar.llm.dom import HEADER, MAIN, Forest, Kind
from halfstar.llm.layouts import ARTICLE_LETTER, SyntheticPage
from halfstar.sources import files
from halfstar.sources.scratch import materialize, scratch_folder

_TRAINING_PARTITIONS = 4
_LAYOUTS_AT_ONCE = 100


def extract_text(pages: DataFrame, model: "Extractor") -> DataFrame:
    """Add a ``text`` column with the article extracted from the full page in the ``html`` column.

    Text blocks are in document order, separated by blank lines. Character references are decoded,
    and whitespace and line breaks within a block collapse to one space. Scripts, styles, form
    controls and hidden elements are always excluded. Null pages, empty pages and pages without an
    article produce an empty string. Rows are processed independently, and a node with a zero
    margin is excluded.
    """
    return pages.withColumn(
        "text",
        map_rows_in_arrow(model.texts, "text string", sanitize_text("html"))["text"],
    )


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 300,
    n_layouts: int = 1000,
    n_trees: int = 20,
    depth: int = 7,
) -> "Extractor":
    """Train an extractor on weakly labeled and synthetic pages, with no manual labels.

    Up to ``max_pages`` rows of ``pages`` with an ``article`` element are sampled by content hash.
    They are combined with ``n_layouts`` synthetic pages from :mod:`halfstar.llm.layouts`, which
    cover articles without semantic markup. If ``pages`` is empty, only synthetic pages are used.
    """
    spark = pages.sparkSession
    schema = "features array<float>, label double, weight double"
    article_pages = (
        pages.select(sanitize_text("html").alias("text"))
        .filter(F.col("text").contains("<article"))
        .withColumn("order", F.xxhash64("text"))
    )
    sampled_hashes = F.broadcast(
        article_pages.select("order").distinct().orderBy("order").limit(max_pages)
    )
    sampled_pages = (
        article_pages.join(sampled_hashes, "order").select("text").distinct()
    )
    layout_seeds = spark.range(n_layouts, numPartitions=_TRAINING_PARTITIONS)
    examples = sampled_pages.mapInArrow(_weakly_labeled_examples, schema)
    examples = materialize(
        examples.union(layout_seeds.mapInArrow(_synthetic_examples, schema))
    )
    # Boosting makes hundreds of passes over this bounded dataset, so keep the partition count low.
    train_df = examples.repartition(_TRAINING_PARTITIONS)
    train_df = train_df.withColumn("features", array_to_vector("features"))
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.4, weightCol="weight", seed=1
    )
    return _export_extractor(spark, classifier.fit(train_df), depth)


@dataclass(frozen=True)
class Extractor:
    """Gradient-boosted trees stored as flat node arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the margin (half the log odds) for each feature row."""
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                node = self.children[
                    2 * node
                    + (features[rows, self.feature[node]] > self.threshold[node])
                ]
            total += self.value[node]
        return total

    def texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest = Forest(batch["text"].to_pylist())
            selected = decode(forest, self.margins(forest.features()))
            blocks = [[] for _ in forest.roots]
            for node in np.flatnonzero(
                selected & (forest.node.kind == Kind.TEXT)
            ).tolist():
                blocks[forest.page[node]].append(forest.texts[node])
            yield pa.record_batch({"text": ["\n\n".join(page) for page in blocks]})


def decode(forest: Forest, margins: np.ndarray) -> np.ndarray:
    """Select the consistent set of nodes with the highest total margin, by dynamic programming.

    The bottom-up pass scores each node as its margin plus the scores of all positive children, or
    of the best child if none is positive. The top-down pass selects children only under selected
    parents.
    """
    parent = forest.node.parent
    is_text = forest.node.kind == Kind.TEXT
    score = np.zeros(len(parent))
    gains = np.zeros(len(parent))
    best = np.full(len(parent), -np.inf)
    for depth, level in reversed(list(enumerate(forest.levels))):
        child_score = np.where(
            is_text[level], 0, gains[level] + np.minimum(best[level], 0)
        )
        score[level] = margins[level] + child_score
        if depth:
            np.add.at(gains, parent[level], np.maximum(score[level], 0))
            np.maximum.at(best, parent[level], score[level])

    selected = score > 0
    for level in forest.levels[1:]:
        best_children = level[score[level] == best[parent[level]]]
        selected[
            best_children[np.unique(parent[best_children], return_index=True)[1]]
        ] = True
        selected[level] &= selected[parent[level]]
    return selected


def _weakly_labeled_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label pages with one ``article`` element, treating its non-boilerplate text as positive."""
    for batch in slice_batches(batches):
        forest = Forest(batch["text"].to_pylist())
        is_article = forest.node.is_article > 0
        hints = forest.node.hints
        ancestor = forest.nearest(is_article | (hints & ~(MAIN | HEADER) > 0))
        n_headlines = forest.total(
            is_article[ancestor] & (forest.node.kind == Kind.HEADLINE)
        )
        is_unambiguous = ((forest.total(is_article) == 1) & (n_headlines == 1))[
            forest.roots
        ]
        yield _build_examples(forest, is_article[ancestor]).filter(
            is_unambiguous[forest.page]
        )


def _synthetic_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _LAYOUTS_AT_ONCE):
            seeds = batch["id"][offset : offset + _LAYOUTS_AT_ONCE].to_pylist()
            forest = Forest([SyntheticPage(seed).html() for seed in seeds])
            in_article = np.zeros(len(forest.index), bool)
            in_article[
                [n for n, text in forest.texts.items() if ARTICLE_LETTER in text]
            ] = True
            yield _build_examples(forest, in_article)


def _build_examples(forest: Forest, in_article: np.ndarray) -> pa.RecordBatch:
    """Label each node 1 if its subtree has article text, down-weighting nodes of large pages."""
    features = forest.features()
    n_nodes, n_features = features.shape
    label = forest.total(in_article & (forest.node.kind == Kind.TEXT)) > 0
    return pa.record_batch(
        {
            "features": build_list_array(
                features.ravel(), forest.index.repeat(n_features), n_nodes
            ),
            "label": label.astype(float),
            "weight": np.bincount(forest.page)[forest.page] ** -0.5,
        }
    )


def _export_extractor(
    spark: SparkSession, model: GBTClassificationModel, depth: int
) -> Extractor:
    """Read the trees from the saved model, so pages can be scored in the task that parses them."""
    model_path = scratch_folder(spark, "trees").path
    model.save(model_path)
    nodes = (
        spark.read.parquet(files.join(model_path, "data"))
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "prediction",
            "leftChild",
            "rightChild",
            F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
            F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
                "threshold"
            ),
        )
        .toPandas()
        .sort_values(["treeID", "id"], ignore_index=True)
    )
    roots = np.flatnonzero(nodes["id"] == 0)
    children = nodes[["leftChild", "rightChild"]].to_numpy()
    children = (
        np.where(children < 0, nodes[["id"]], children) + roots[nodes["treeID"], None]
    )
    values = (
        nodes["prediction"].to_numpy() * np.array(model.treeWeights)[nodes["treeID"]]
    )
    splits = nodes["feature"].to_numpy(), nodes["threshold"].to_numpy()
    return Extractor(roots, *splits, children.ravel(), values, depth)
