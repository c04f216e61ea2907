"""Train, save and load the win model."""

import logging

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rinkbook import schemas
from rinkbook.functions.dates import WORKBOOK_TITLE
from rinkbook.jobs.boxscores import build_scoring_table
from rinkbook.jobs.lines import compile_sheets
from rinkbook.models.win import extract_linear_model, win_pipeline
from rinkbook.operators.bets import scores_odds_table
from rinkbook.operators.raw import game_table
from rinkbook.sources.archive import read_raw, read_score_tables
from rinkbook.sources.catalog import read_aliases, read_path, save_tables
from rinkbook.sources.releases import current_release, new_release
from rinkbook.staging import materialize, run_concurrently

log = logging.getLogger(__name__)


class ModelError(Exception):
    """Raised when a saved model is missing or incomplete."""


def train_win_model(
    spark: SparkSession,
    archive: str,
    sheets_path: str,
    aliases_path: str,
    model_folder: str,
    title: str = WORKBOOK_TITLE,
) -> PipelineModel:
    """Fit the win model on all bets settled from the archive and the odds sheets, and save it.

    The release contains the ``pipeline``, a ``coefficients`` table, and the quarantined games and sheets that
    were excluded from training. The previous model stays current until all of these are written.
    """
    sheets = read_path(spark, sheets_path, schemas.ODDS_ROWS)
    aliases = read_aliases(spark, aliases_path)
    with new_release(spark, model_folder) as release_dir:
        build_tasks = [
            lambda: materialize(
                build_scoring_table(read_score_tables(spark, archive), release_dir)
            ),
            lambda: game_table(read_raw(spark, archive)),
            lambda: compile_sheets(sheets, aliases, release_dir, title),
        ]
        model = win_pipeline().fit(
            scores_odds_table(*run_concurrently(spark, build_tasks))
        )
        model.write().session(spark).save(f"{release_dir}/pipeline")
        save_tables(
            spark,
            {"coefficients": extract_linear_model(model).to_table(spark)},
            release_dir,
        )
    return model


def load_win_model(spark: SparkSession, model_folder: str) -> PipelineModel:
    """Load the latest model saved by :func:`train_win_model`. No training data is needed.

    Raises ``ModelError`` if the model is missing or incomplete.
    """
    if (release_dir := current_release(spark, model_folder)) is None:
        raise ModelError(f"no training has finished in {model_folder}")
    try:
        model = PipelineModel.read().session(spark).load(f"{release_dir}/pipeline")
        linear_model = extract_linear_model(model)
    except (AnalysisException, KeyError, TypeError, ValueError) as error:
        raise ModelError(
            f"the model in {release_dir} is incomplete: {error}"
        ) from error
    if not linear_model.train_rows:
        log.warning(
            "the model in %s was fitted to no bets, and forecasts nothing", release_dir
        )
    return model
