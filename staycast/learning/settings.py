"""Prediction tasks, learner hyperparameters and training budgets."""

from __future__ import annotations

from dataclasses import dataclass, replace

from staycast.operators.ranking import SEED
from staycast.operators.sampling import BIN_CAP, NUM_FOLDS, TARGET_CUTOFF

# Caps the block size at low learning rates, so leaves can be collected and an interruption loses little work.
MAX_BLOCK_ROUNDS = 100


@dataclass(frozen=True)
class Task:
    """A prediction task, with its ``target`` column in the training sets and its column name in reports."""

    name: str
    target: str
    reported_as: str


SURVIVAL = Task("survival", target="bucket", reported_as="survival_time")
SPEND = Task("spend", target="total_amount_spent", reported_as="total_amount_spent")


@dataclass(frozen=True)
class Budget:
    """Hyperparameter caps that reduce training cost without changing the training rows."""

    max_rounds: int
    patience: int
    max_depth: int
    max_bins: int
    trees: int
    min_splits: int
    must_select: bool = True


# A small ensemble of shallow trees has few splits, so select every feature that is used at least once.
QUICK = Budget(
    max_rounds=50, patience=10, max_depth=4, max_bins=64, trees=40, min_splits=0
)
# Same tree and feature selection settings as FULL, with fewer rounds.
MEDIUM = Budget(
    max_rounds=200,
    patience=50,
    max_depth=8,
    max_bins=255,
    trees=1_000,
    min_splits=25,
    must_select=False,
)
# High enough not to cap any of the recipes below.
FULL = replace(MEDIUM, max_rounds=50_000, patience=1_000)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting settings, with early stopping ``patience`` rounds after the best validation loss.

    ``min_gain`` is the minimum reduction in the residual sum of squares for a tree's root split. Residuals are
    recomputed after each block of rounds, whose learning rates sum to at most ``block_step``. A value of 0
    recomputes them every round, which costs a separate set of passes over the sample for each tree.
    """

    algorithm: str
    max_rounds: int
    patience: int
    learning_rate: float = 0.02
    max_depth: int = 8
    feature_share: float = 0.221856
    row_share: float = 1.0
    min_leaf_rows: int = 20
    max_bins: int = 255
    min_gain: float = 0.02
    block_step: float = 0.5

    def __post_init__(self) -> None:
        if not self.max_rounds > self.patience >= 1:
            raise ValueError("Boosting needs max_rounds > patience >= 1.")
        if not 0 < self.learning_rate <= 1 or not 0 <= self.block_step <= 1:
            raise ValueError(
                "Boosting needs 0 < learning_rate <= 1 and 0 <= block_step <= 1."
            )

    @property
    def block_rounds(self) -> int:
        """The number of rounds fitted between residual updates."""
        return min(max(1, int(self.block_step / self.learning_rate)), MAX_BLOCK_ROUNDS)

    def within(self, budget: Budget) -> Boosting:
        """Return a copy of these settings capped by ``budget``."""
        return replace(
            self,
            max_rounds=min(self.max_rounds, budget.max_rounds),
            patience=min(self.patience, budget.patience),
            max_depth=min(self.max_depth, budget.max_depth),
            max_bins=min(self.max_bins, budget.max_bins),
        )


@dataclass(frozen=True)
class Forest:
    """Random forest classifier settings."""

    algorithm: str = "forest"
    trees: int = 1_000
    max_depth: int = 8

    def within(self, budget: Budget) -> Forest:
        """Return a copy of these settings capped by ``budget``."""
        return replace(
            self,
            trees=min(self.trees, budget.trees),
            max_depth=min(self.max_depth, budget.max_depth),
        )


@dataclass(frozen=True)
class Recipe:
    """Training configuration: ``selector`` selects features on the first fold and ``learner`` fits every fold.

    By default, folds are split by account-week, so an account can appear in both training and validation.
    ``whole_accounts`` groups folds by account, which gives a more conservative estimate for new accounts.

    If no feature exceeds ``min_splits`` splits, the run fails when ``must_select`` is set and warns otherwise.
    """

    task: Task
    selector: Boosting
    learner: Boosting | Forest
    min_splits: int = 25
    folds: int = NUM_FOLDS
    seed: int = SEED
    whole_accounts: bool = False
    bin_cap: int = BIN_CAP
    target_cutoff: float = TARGET_CUTOFF
    must_select: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.learner, Forest) and self.task != SURVIVAL:
            raise ValueError(
                "The forest is a classifier, so it can only learn survival."
            )
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds.")

    def adjusted(self, **options: float | None) -> Recipe:
        """Return a copy with learner settings such as ``learning_rate`` overridden. None values are ignored."""
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        if unknown := sorted(set(overrides) - set(vars(self.learner))):
            raise ValueError(
                f"The {self.learner.algorithm} learner has no setting {', '.join(unknown)}."
            )
        return replace(self, learner=replace(self.learner, **overrides))

    def within(self, budget: Budget | None) -> Recipe:
        """Return this recipe capped by ``budget``, or unchanged if ``budget`` is None."""
        if budget is None:
            return self
        return replace(
            self,
            selector=self.selector.within(budget),
            learner=self.learner.within(budget),
            min_splits=min(self.min_splits, budget.min_splits),
            must_select=self.must_select and budget.must_select,
        )


_SURVIVAL_BOOSTING = Boosting("boost", max_rounds=5_000, patience=150)
_SPEND_BOOSTING = Boosting("boost", max_rounds=50_000, patience=1_000)
_SUBSAMPLED = Boosting(
    "subsampled",
    max_rounds=5_000,
    patience=50,
    learning_rate=0.1,
    feature_share=0.9,
    row_share=0.9,
)

SURVIVAL_BOOST = Recipe(SURVIVAL, _SURVIVAL_BOOSTING, _SURVIVAL_BOOSTING)
SURVIVAL_SUBSAMPLED = Recipe(SURVIVAL, _SURVIVAL_BOOSTING, _SUBSAMPLED)
SURVIVAL_FOREST = Recipe(SURVIVAL, _SURVIVAL_BOOSTING, Forest())
SPEND_BOOST = Recipe(SPEND, _SPEND_BOOSTING, _SPEND_BOOSTING)
SPEND_SUBSAMPLED = Recipe(SPEND, _SPEND_BOOSTING, _SUBSAMPLED)
RECIPES = (
    SURVIVAL_BOOST,
    SURVIVAL_SUBSAMPLED,
    SURVIVAL_FOREST,
    SPEND_BOOST,
    SPEND_SUBSAMPLED,
)


def get_recipe(task: str, algorithm: str = "boost", seed: int = SEED) -> Recipe:
    """Look up a recipe in ``RECIPES`` by the task and algorithm used in saved model names."""
    recipes_by_key = {
        (recipe.task.name, recipe.learner.algorithm): recipe for recipe in RECIPES
    }
    if (task, algorithm) not in recipes_by_key:
        raise ValueError(
            f"There is no {algorithm} model for {task}; choose from {sorted(recipes_by_key)}."
        )
    return replace(recipes_by_key[task, algorithm], seed=seed)
