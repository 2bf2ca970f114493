"""The artifacts needed to score and explain with one model, independent of the learner that trained it."""

from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

NODE_SCHEMA = """tree_id int, node_id int, feature string, threshold double, left_categories array<string>,
    missing_left boolean, left_id int, right_id int, leaf_value double, cover double"""


class Node(NamedTuple):
    """A node of a decision tree. Node 0 is the root, and a leaf has no ``feature``.

    A number below ``threshold`` or a category in ``left_categories`` goes left. A null or an unknown category
    goes left if ``missing_left``. ``leaf_value`` is in log-odds and ``cover`` is the training weight.
    """

    tree_id: int
    node_id: int
    feature: str | None = None
    threshold: float | None = None
    left_categories: list[str] | None = None
    missing_left: bool | None = None
    left_id: int | None = None
    right_id: int | None = None
    leaf_value: float | None = None
    cover: float = 1.0


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Linear calibration in log-odds space (Platt scaling). Preserves the ranking of deals."""

    slope: float
    intercept: float


@dataclass(frozen=True)
class Isotonic:
    """A monotonic calibration curve stored as a paged table of knots. ``page_starts`` indexes all but the first page."""

    page_starts: tuple[float, ...]
    path: str = field(compare=False)


@dataclass(frozen=True)
class Rates:
    """A target encoding table with the win rate for each value of column ``source``. Unseen values get ``prior``."""

    source: str
    prior: float
    path: str = field(compare=False)


@dataclass(frozen=True)
class ModelBundle:
    """A trained model. Its size depends on its trees and vocabularies; data that scales with row count stays in tables."""

    name: str
    trained_at: datetime
    n_train_rows: int
    features: tuple[str, ...]
    categories: dict[str, tuple[str, ...]]
    nodes: tuple[Node, ...]
    calibrator: SigmoidCalibrator | Isotonic | None = None
    rates: tuple[Rates, ...] = ()


ModelBundles = dict[str, ModelBundle]
