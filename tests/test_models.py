import itertools
import math
from dataclasses import asdict, replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from regulars.churn import explanation, leaves, network, search, stack
from regulars.churn.inputs import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    NO_HOLDOUT,
    NUMERIC_FEATURES,
    TrainingSide,
)
from regulars.churn.search import SearchSettings
from regulars.churn.stack import ChurnModel, RiskThresholds
from regulars.churn.trees import (
    BoostSettings,
    ForestSettings,
    TreeModel,
    TreeTrainer,
    fit_boosted_trees,
)
from regulars.errors import DataCheckError
from regulars.operators.encoding import fit_one_hot_slots
from regulars.settings import DEFAULTS
from tests.helpers import f1_score, to_pandas, roc_auc

PROBABILITY_COLUMNS = ["tree_prob", "net_prob", "predicted_prob"]


@pytest.fixture(scope="module")
def scores(analysis):
    return to_pandas(analysis.risk_scores, "user_id")


@pytest.fixture(scope="module")
def held_out(analysis):
    return analysis.split_customers.where("split = 'test'")


@pytest.fixture(scope="module")
def deep_trees(analysis):
    with TreeTrainer(analysis.training_side, 1) as trainer:
        settings = BoostSettings(trees=4, max_depth=4, row_share=0.8, column_share=0.7)
        return trainer.boost(settings), trainer.boost(replace(settings, trees=2))


def logit(probability):
    return np.log(probability / (1 - probability))


def flip_churn_labels(customers_df, condition):
    return customers_df.withColumn(
        "churn", F.expr(f"if({condition}, 1 - churn, churn)")
    )


def collect_feature_vectors(model, customers_df):
    encoded_df = model.encoder.transform(customers_df).orderBy("user_id")
    return np.array(
        [
            values
            for (values,) in encoded_df.select(vector_to_array("features")).collect()
        ]
    )


@pytest.mark.parametrize("column", PROBABILITY_COLUMNS)
def test_models_generalise_to_test_set(scores, column):
    test_scores = scores[scores.split == "test"]
    assert test_scores[column].between(0, 1).all()
    assert (
        roc_auc(test_scores.churn, test_scores[column])
        > roc_auc(test_scores.churn, -test_scores.active_days) - 0.02
    )
    assert (
        f1_score(test_scores.churn, test_scores[column] > 0.5)
        > f1_score(test_scores.churn, test_scores.churn >= 0) + 0.1
    )


def test_forest_generalises_and_scores_match_after_reload(
    spark, analysis, held_out, tmp_path
):
    with TreeTrainer(analysis.training_side, 42) as trainer:
        forest = trainer.forest(ForestSettings())
    test_scores = to_pandas(forest.score(held_out, "risk"), "user_id")
    assert (
        roc_auc(test_scores.churn, test_scores.risk)
        > roc_auc(test_scores.churn, -test_scores.active_days) - 0.02
    )
    forest.save(spark, str(tmp_path))
    loaded = TreeModel.load(spark, str(tmp_path))
    assert to_pandas(loaded.score(held_out, "risk"), "user_id").risk.equals(
        test_scores.risk
    )


def test_stack_base_models_match_standalone_models(analysis, scores):
    standalone_models = stack.BaseModels(analysis.boosted_trees, analysis.neural_net)
    actual = to_pandas(standalone_models.score(analysis.split_customers), "user_id")
    assert actual[PROBABILITY_COLUMNS[:2]].equals(scores[PROBABILITY_COLUMNS[:2]])


def test_blended_probabilities_and_risk_levels(analysis, scores):
    blend = analysis.churn_model.blend
    weighted_sum = (
        blend.tree_weight * scores.tree_prob + blend.net_weight * scores.net_prob
    )
    assert np.allclose(logit(scores.predicted_prob), blend.intercept + weighted_sum)
    assert scores.predicted_prob.mean() == pytest.approx(scores.churn.mean(), abs=0.02)
    assert (scores.predicted == (scores.predicted_prob > 0.5)).all()
    expected_levels = np.array(["low", "mid", "high"])[
        np.searchsorted([0.4, 0.7], scores.predicted_prob)
    ]
    assert (scores.risk_level == expected_levels).all()


def test_stack_is_independent_of_test_labels_and_partitioning(analysis, scores):
    modified_df = flip_churn_labels(
        analysis.split_customers, "split = 'test'"
    ).repartition(5)
    model = ChurnModel.fit(modified_df, DEFAULTS.boost, DEFAULTS.net, DEFAULTS.seed)
    refit_scores = to_pandas(model.score(modified_df, RiskThresholds()), "user_id")
    assert refit_scores[PROBABILITY_COLUMNS].equals(scores[PROBABILITY_COLUMNS])


def test_out_of_fold_predictions_have_no_label_leakage(analysis):
    def fit_predict(customers_df):
        return to_pandas(
            stack.predict_out_of_fold(customers_df, BoostSettings(2), DEFAULTS.net, 42),
            "user_id",
        )

    before = fit_predict(analysis.split_customers)
    after = fit_predict(flip_churn_labels(analysis.split_customers, "fold = 2"))
    for column in ("tree_prob", "net_prob"):
        assert ((before[column] == after[column]) == (before.fold == 2)).all()
    net_scores = to_pandas(
        stack.predict_net_out_of_fold(analysis.split_customers, DEFAULTS.net, 42),
        "user_id",
    )
    assert net_scores.net_prob.equals(before.net_prob)


def test_reloaded_stack_reproduces_scores_and_handles_unexpected_inputs(
    spark, analysis, scores, tmp_path
):
    analysis.churn_model.save(spark, str(tmp_path))
    model = ChurnModel.load(spark, str(tmp_path))
    customers_df = analysis.split_customers

    def score(df):
        return to_pandas(model.score(df, RiskThresholds()), "user_id")[
            PROBABILITY_COLUMNS
        ]

    assert score(customers_df).equals(scores[PROBABILITY_COLUMNS])
    edge_case_df = customers_df.withColumns(
        {"gender": F.lit("unseen"), "total_quantity": F.lit(-3.0)}
    )
    assert score(edge_case_df).notna().all(axis=None)
    with pytest.warns(UserWarning, match="absent model inputs with 0: active_days"):
        imputed_scores = score(customers_df.drop("active_days"))
    assert imputed_scores.equals(
        score(customers_df.withColumn("active_days", F.lit(0.0)))
    )


def test_unseen_category_is_encoded_as_all_zeros(analysis, held_out):
    tree_model = analysis.churn_model.base.trees
    gender_mask = np.array(tree_model.encoder.owners) == "gender"
    assert collect_feature_vectors(tree_model, held_out)[:, gender_mask].any()
    assert not collect_feature_vectors(
        tree_model, held_out.withColumn("gender", F.lit("unseen"))
    )[:, gender_mask].any()


def test_net_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    settings = network.NetSettings(5, 4, 3)
    inputs = rng.normal(size=(20, 8))
    labels = rng.integers(0, 2, (20, 1))
    weights = network._init_weights(settings, 0)

    def compute_loss(flat_weights, gradient_buffer):
        layers, layer_gradients = (
            network._unflatten_weights(vector, settings)
            for vector in (flat_weights, gradient_buffer)
        )
        dropout_rng = np.random.default_rng(1)
        return network._backpropagate(
            layers, layer_gradients, inputs, labels, 0.25, dropout_rng
        ) / len(labels)

    gradient, scratch = np.zeros((2, len(weights)))
    base_loss = compute_loss(weights, gradient)
    numerical_gradient = [
        (compute_loss(weights + step, scratch) - base_loss) / 1e-7
        for step in 1e-7 * np.eye(len(weights))
    ]
    assert np.allclose(gradient, numerical_gradient, atol=1e-5)


def test_net_training_loss_decreases(analysis):
    losses = analysis.churn_model.base.net.losses
    assert len(losses) == DEFAULTS.net.epochs
    assert losses[-1] < losses[0]


def test_net_trains_on_synthetic_samples_without_validation_leakage(analysis, held_out):
    def fit(customers_df):
        request = (replace(DEFAULTS.net, synthetic_factor=3), 1)
        return network.fit_nets(
            TrainingSide.of(customers_df, "validates"), [request], 42
        )[0]

    net = fit(analysis.split_customers)
    test_scores = to_pandas(net.score(held_out, "risk"))
    assert (
        roc_auc(test_scores.churn, test_scores.risk)
        > roc_auc(test_scores.churn, -test_scores.active_days) - 0.02
    )
    masked_active_days = F.expr("if(validates, 0D, active_days)")
    refit_net = fit(
        analysis.split_customers.withColumn("active_days", masked_active_days)
    )
    assert np.array_equal(refit_net.weights, net.weights)


def test_clearing_cache_during_training_does_not_change_net_weights(spark, analysis):
    epoch_results = network.fit_nets_by_epoch(
        analysis.training_side, [(DEFAULTS.net, NO_HOLDOUT)], DEFAULTS.seed
    )
    next(epoch_results)
    spark.catalog.clearCache()
    *_, (net,) = epoch_results
    assert np.array_equal(net.weights, analysis.neural_net.weights)


def test_intermediate_net_weights_match_shorter_training_run(analysis):
    extended_settings = replace(DEFAULTS.net, epochs=DEFAULTS.net.epochs + 5)
    epoch_results = network.fit_nets_by_epoch(
        analysis.training_side, [(extended_settings, NO_HOLDOUT)], DEFAULTS.seed
    )
    weights_by_epoch = {len(net.losses): net.weights for (net,) in epoch_results}
    assert max(weights_by_epoch) == extended_settings.epochs
    assert np.array_equal(
        weights_by_epoch[DEFAULTS.net.epochs], analysis.neural_net.weights
    )


def test_staged_predictions_match_ensembles_of_same_size(spark, deep_trees, held_out):
    leaf_nodes = leaves.leaves_of(spark, deep_trees[0].ensemble)
    staged_log_odds = leaves.staged_log_odds(
        leaf_nodes, collect_feature_vectors(deep_trees[0], held_out), [4, 2]
    )
    for model, log_odds in zip(deep_trees, staged_log_odds.T):
        assert np.allclose(
            logit(to_pandas(model.score(held_out, "p"), "user_id").p), log_odds
        )


def test_shapley_values_match_brute_force_enumeration(spark, deep_trees, held_out):
    model = deep_trees[0]
    first_tree_leaves = [
        leaf for leaf in leaves.leaves_of(spark, model.ensemble) if leaf.tree == 0
    ]
    used_features = sorted(
        {feature for leaf in first_tree_leaves for feature in leaf.features}
    )
    vectors = collect_feature_vectors(model, held_out)[:20]
    expected = np.zeros_like(vectors)
    for mask in itertools.product([False, True], repeat=len(used_features)):
        coalition = list(itertools.compress(used_features, mask))
        coalition_value = sum(
            leaf.log_odds
            * np.where(
                np.isin(leaf.features, coalition), leaf.passes(vectors), leaf.share
            ).prod(axis=1)
            for leaf in first_tree_leaves
        )
        for feature, in_coalition in zip(used_features, mask):
            inverse_weight = len(used_features) * math.comb(
                len(used_features) - 1, len(coalition) - in_coalition
            )
            expected[:, feature] += (
                coalition_value if in_coalition else -coalition_value
            ) / inverse_weight
    assert np.allclose(leaves.shapley_values(first_tree_leaves, vectors), expected)


def test_attributions_sum_to_log_odds(analysis, scores, held_out):
    attributions = to_pandas(
        explanation.attributions(held_out, analysis.churn_model.base.trees)
    )
    contributions = attributions.pivot(
        index="user_id", columns="feature", values="contribution"
    )
    test_scores = scores[scores.split == "test"]
    train_scores = scores[scores.split == "train"]
    (base_value,) = attributions.base_value.unique()
    assert set(contributions.columns) == set(FEATURE_COLUMNS)
    assert np.allclose(
        base_value + contributions.sum(axis=1), logit(test_scores.tree_prob), atol=1e-9
    )
    assert base_value == pytest.approx(
        logit(train_scores.tree_prob).groupby(train_scores.churn).mean().mean()
    )
    assert np.allclose(
        attributions.groupby("feature").mean_abs_contribution.first(),
        contributions.abs().mean(),
    )


def test_permutation_importance(spark, analysis, scores, held_out):
    base_models = analysis.churn_model.base
    actual = to_pandas(
        explanation.permutation_importance(held_out, base_models, 42), "model", "rank"
    )
    test_scores = scores[scores.split == "test"]
    for model_name, column, num_features in (
        ("trees", "tree_prob", 15),
        ("net", "net_prob", 8),
    ):
        importances = actual.loc[model_name]
        f1_drops = np.stack(importances.drops)
        assert f1_drops.shape == (num_features, 10)
        assert np.allclose(
            importances.base_f1, f1_score(test_scores.churn, test_scores[column] > 0.5)
        )
        assert np.allclose(importances.importance_mean, f1_drops.mean(axis=1))
        assert np.allclose(importances.importance_std, f1_drops.std(axis=1))
        assert importances.importance_mean.is_monotonic_decreasing
        assert f1_drops[0].min() > 0 and len(set(f1_drops[0])) > 5


def test_unused_features_have_zero_importance(spark, analysis, deep_trees, held_out):
    tree_model = deep_trees[1]
    base_models = stack.BaseModels(tree_model, analysis.neural_net)
    actual = to_pandas(
        explanation.permutation_importance(held_out, base_models, 42, 2),
        "model",
        "rank",
    )
    source_features = tree_model.encoder.owners
    leaf_nodes = leaves.leaves_of(spark, tree_model.ensemble)
    used_features = {
        source_features[feature] for leaf in leaf_nodes for feature in leaf.features
    }
    unused_importances = actual.loc["trees"][
        lambda pdf: ~pdf.feature.isin(used_features)
    ]
    assert not np.stack(unused_importances.drops).any()
    permuted_columns = {
        name: F.expr(f"lag({name}, 1, {name}) OVER (ORDER BY hash(user_id))")
        for name in unused_importances.feature
    }
    permuted_scores = to_pandas(
        tree_model.score(held_out.withColumns(permuted_columns), "p"), "user_id"
    )
    assert permuted_scores.p.equals(
        to_pandas(tree_model.score(held_out, "p"), "user_id").p
    )


def test_permuted_log_odds_match_scoring_permuted_vectors(spark, deep_trees, held_out):
    leaf_nodes = leaves.leaves_of(spark, deep_trees[0].ensemble)
    vectors = collect_feature_vectors(deep_trees[0], held_out)
    columns = range(vectors.shape[1])
    actual = leaves.permuted_log_odds(leaf_nodes, vectors, vectors[::-1], columns)
    for column, log_odds in zip([-1, *columns], actual.T):
        permuted_vectors = np.where(np.equal(columns, column), vectors[::-1], vectors)
        assert np.allclose(
            log_odds, leaves.staged_log_odds(leaf_nodes, permuted_vectors, [4]).ravel()
        )


def test_feature_importance_per_category_value(spark, analysis, scores, held_out):
    tree_model = analysis.churn_model.base.trees
    slots_df = fit_one_hot_slots(analysis.split_customers, CATEGORICAL_FEATURES)
    actual = to_pandas(
        explanation.compute_feature_importance(held_out, tree_model, slots_df, 42),
        "position",
    )
    test_scores = scores[scores.split == "test"]
    f1_drops = np.stack(actual.drops)
    assert list(actual.index) == list(range(8 + slots_df.count()))
    assert list(actual.feature) == [
        *NUMERIC_FEATURES,
        *to_pandas(slots_df, "slot").attribute,
    ]
    assert np.allclose(
        actual.base_f1, f1_score(test_scores.churn, test_scores.tree_prob > 0.5)
    )
    assert np.allclose(
        actual[["importance_mean", "importance_std"]].T,
        [f1_drops.mean(1), f1_drops.std(1)],
    )
    ranked = actual.sort_values("importance_mean", ascending=False, kind="stable")
    assert (
        list(ranked["rank"]) == list(range(1, len(actual) + 1))
        and ranked.drops.iloc[0].min() > 0
    )

    shap_values = leaves.shapley_values(
        leaves.leaves_of(spark, tree_model.ensemble),
        collect_feature_vectors(tree_model, held_out),
    )
    mean_abs_shap = dict(
        zip(tree_model.encoder.columns, np.abs(shap_values).mean(axis=0))
    )
    expected = (
        (actual.feature + ("=" + actual.value).fillna("")).map(mean_abs_shap).fillna(0)
    )
    assert np.allclose(actual.mean_abs_contribution, expected)
    assert not f1_drops[expected == 0].any()


def test_rejects_high_cardinality_categorical_features(analysis):
    with pytest.raises(DataCheckError, match="over 10 values"):
        fit_boosted_trees(analysis.training_side, BoostSettings(max_indicators=10), 42)


def test_min_split_gain_limits_tree_size(analysis):
    candidates = (
        BoostSettings(trees=1, max_depth=4, min_split_gain=gain)
        for gain in (0.0, 50.0, 1e6)
    )
    node_counts = [
        fit_boosted_trees(analysis.training_side, settings, 42).ensemble.totalNumNodes
        for settings in candidates
    ]
    assert node_counts[0] > node_counts[1] > node_counts[2] == 1


def test_net_rejects_values_outside_log_transform_domain(analysis):
    invalid_df = analysis.split_customers.withColumn(
        "total_quantity", F.expr("total_quantity - 4")
    )
    with pytest.raises(DataCheckError, match="total_quantity"):
        network.fit_net(TrainingSide.of(invalid_df), DEFAULTS.net, 42)


@pytest.mark.parametrize("copies", [1, 150])
def test_net_weights_are_averaged_every_epoch_for_small_and_large_datasets(
    analysis, held_out, copies
):
    replicated_df = analysis.split_customers.withColumn(
        "copy", F.explode(F.lit(list(range(copies))))
    )
    training_data = TrainingSide.of(
        replicated_df.withColumn("user_id", F.xxhash64("user_id", "copy"))
    )
    nets = [
        net
        for (net,) in network.fit_nets_by_epoch(
            training_data, [(replace(DEFAULTS.net, epochs=8), NO_HOLDOUT)], 42
        )
    ]
    assert [len(net.losses) for net in nets] == list(range(1, 9))
    test_scores = to_pandas(nets[-1].score(held_out, "risk"))
    assert (
        roc_auc(test_scores.churn, test_scores.risk)
        > roc_auc(test_scores.churn, -test_scores.active_days) - 0.02
    )


def test_boosting_candidates_cover_search_space():
    families = search.propose_boost_families(
        DEFAULTS.search, DEFAULTS.seed, DEFAULTS.boost
    )
    assert len({family[0].learning_rate for family in families}) >= 10
    assert {
        settings.max_depth
        for settings in itertools.chain(*families)
        if settings.trees > 250
    } == {2, 3, 4}
    assert (
        len(search.propose_boost_families(SearchSettings(50, 1), 42, DEFAULTS.boost))
        == 50
    )


@pytest.mark.parametrize("trials", [1, 23, 50])
def test_search_candidates_are_unique_and_within_bounds(trials):
    search_settings = SearchSettings(trials)
    boost_candidates = list(
        itertools.chain(
            *search.propose_boost_families(search_settings, 42, DEFAULTS.boost)
        )
    )
    net_candidates = list(
        itertools.chain(*search.propose_net_families(search_settings, 42, DEFAULTS.net))
    )
    for candidates, ranges in (
        (boost_candidates, search.BOOST_RANGES),
        (net_candidates, search.NET_RANGES),
    ):
        assert len(set(candidates)) == len(candidates) == trials
        for name, (low, high) in ranges.items():
            assert all(
                low <= getattr(settings, name) <= high for settings in candidates
            )


@pytest.mark.parametrize(
    ("run", "base", "measure"),
    [
        (search.try_boosted_trees, DEFAULTS.boost, "f1"),
        (search.try_nets, DEFAULTS.net, "macro_f1"),
    ],
)
def test_search_selects_best_trial_on_validation_set(analysis, run, base, measure):
    trials_df = run(
        analysis.split_customers, SearchSettings(4, family_size=2), 42, base
    )
    results = to_pandas(trials_df, "trial")
    best_settings = search.get_best_settings(trials_df, base)
    validation_set = to_pandas(analysis.split_customers.where("validates"))
    assert (results.tp + results.fn == validation_set.churn.sum()).all()
    assert (results.fp + results.tn == (1 - validation_set.churn).sum()).all()
    assert list(results.index[results.is_best]) == [results[measure].idxmax()]
    (best_params,) = results[results.is_best].filter(asdict(base)).to_dict("records")
    assert best_settings == replace(base, **best_params) != base
    assert results[measure].max() > 0.65
