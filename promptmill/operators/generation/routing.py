"""Prompt routing: a model selects a topic-specific template for each input, or falls back to the default."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from promptmill.functions.templates import fill_template_parts, split_template
from promptmill.functions.text import concat_ordered, strip
from promptmill.models.chat import ChatModel
from promptmill.operators.generation.extraction import parse_structured
from promptmill.operators.generation.inference import generate
from promptmill.operators.generation.prompts import build_prompt_column, render_prompts
from promptmill.operators.hot_keys import first_per_key

DEFAULT_ROUTE = "DEFAULT"
PASSTHROUGH_TEMPLATE = "{input}"
ROUTING_TEMPERATURE = 0.0
ROUTER_TEMPLATE = (
    "Pick a route or DEFAULT. Reply with a ```json block holding destination and next_inputs; "
    "you may reword the input.\nRoutes:\n{catalogue}\nInput: {input}"
)

_DECISION_SCHEMA = StructType(
    [StructField("destination", StringType()), StructField("next_inputs", StringType())]
)
_MAX_BROADCAST_BYTES = 8 << 20
_MAX_CATALOG_BYTES = 8 << 20


class Routes:
    """A validated routing table of ``name``, ``route_no``, ``description`` and ``prompt_template``.

    Templates use the ``{input}`` placeholder. Names must be unique so that the join never duplicates rows.
    """

    def __init__(self, frame: DataFrame):
        size_aggs = [
            F.sum(F.octet_length(F.concat("name", column)))
            for column in ("prompt_template", "description")
        ]
        n_routes, n_names, n_bytes, catalog_bytes = frame.agg(
            F.count("*"), F.count_distinct("name"), *size_aggs
        ).first()
        if n_names != n_routes:
            raise ValueError(
                f"Route names must be unique, but {n_routes} routes have {n_names} names"
            )
        self.frame = frame
        self._is_small = (n_bytes or 0) <= _MAX_BROADCAST_BYTES
        self._catalogue_bytes = catalog_bytes or 0

    @classmethod
    def from_list(
        cls, spark: SparkSession, routes: Sequence[tuple[str, str, str]]
    ) -> Self:
        """Create routes from ``(name, description, prompt_template)`` tuples, in catalog order."""
        schema = "route_no int, name string, description string, prompt_template string"
        return cls(
            spark.createDataFrame(
                [(route_no, *route) for route_no, route in enumerate(routes)], schema
            )
        )

    def listed(self) -> DataFrame:
        """Return the routes, raising if the catalog is too large to include in every prompt or task."""
        if self._catalogue_bytes > _MAX_CATALOG_BYTES:
            raise ValueError(
                f"A catalogue of {self._catalogue_bytes} bytes is too large to go into every prompt"
            )
        return self.frame

    def destinations(self) -> list[str]:
        """Return the route names in catalog order, followed by the default route."""
        return [
            *(
                name
                for _, name in sorted(
                    self.listed().select("route_no", "name").collect()
                )
            ),
            DEFAULT_ROUTE,
        ]

    def join_onto(self, frame: DataFrame, name_col: str) -> DataFrame:
        """Left-join the routes on ``name_col``, adding ``_route`` and its template parts as ``_pieces``."""
        template_parts = split_template(F.col("prompt_template"), "input")
        routes = self.frame.select(
            F.col("name").alias("_route"), template_parts.alias("_pieces")
        )
        lookup_df = F.broadcast(routes) if self._is_small else routes
        return frame.join(lookup_df, F.col(name_col) == F.col("_route"), "left")


def build_route_catalog(routes: Routes) -> DataFrame:
    """Return a single row whose ``catalogue`` has one ``name: description`` line per route, in catalog order."""
    lines_df = routes.listed().select(
        F.struct("route_no", "name").alias("place"),
        F.concat("name", F.lit(": "), "description").alias("line"),
    )
    return lines_df.agg(
        F.coalesce(concat_ordered("line", "place", "\n"), F.lit("")).alias("catalogue")
    )


def router_prompts(
    frame: DataFrame, input_col: str, routes: Routes, output_col: str = "prompt"
) -> DataFrame:
    """Add the prompt that asks a model to choose a route for each input."""
    values = {
        "catalogue": build_route_catalog(routes).scalar(),
        "input": F.col(input_col),
    }
    return render_prompts(frame, ROUTER_TEMPLATE, values, output_col)


def parse_routes(
    frame: DataFrame,
    reply_col: str,
    input_col: str,
    routes: Routes,
    default: str | None = None,
) -> DataFrame:
    """Parse each router reply into ``route_status``, ``route`` and ``input_used``.

    The status is ``matched``, ``default``, ``unknown`` (no such route) or ``invalid`` (unparseable).
    All but ``matched`` fall back to the default route, and only the first two use the rewritten input.
    If a ``default`` template is given, the same join also adds ``prompt``, as in ``dispatch_routes``.
    """
    parsed_df = parse_structured(frame, reply_col, _DECISION_SCHEMA).withColumn(
        "destination", strip(F.col("destination"))
    )
    status = (
        F.when(F.col("destination").isNull(), "invalid")
        .when(F.col("destination") == DEFAULT_ROUTE, "default")
        .when(F.col("_route").isNotNull(), "matched")
        .otherwise("unknown")
    )
    decision_cols = {
        "route_status": status,
        "route": F.when(status == "matched", F.col("_route")).otherwise(DEFAULT_ROUTE),
        "input_used": F.coalesce(
            F.when(status.isin("matched", "default"), F.col("next_inputs")), input_col
        ),
    }
    decisions_df = routes.join_onto(parsed_df, "destination").withColumns(decision_cols)
    if default is not None:
        decisions_df = _with_prompt(decisions_df, default)
    return decisions_df.drop(
        *_DECISION_SCHEMA.fieldNames(), "parse_error", "_route", "_pieces"
    )


def classify_routes(
    frame: DataFrame,
    input_col: str,
    routes: Routes,
    model: ChatModel,
    default: str | None = None,
) -> DataFrame:
    """Select each row's route with ``model``, adding ``router_reply`` and the columns from ``parse_routes``."""
    prompts_df = router_prompts(frame, input_col, routes, "_prompt")
    replies_df = generate(
        prompts_df, "_prompt", model, "router_reply", temperature=ROUTING_TEMPERATURE
    )
    return parse_routes(
        replies_df.drop("_prompt"), "router_reply", input_col, routes, default
    )


def classify_routes_from_log(
    frame: DataFrame,
    id_col: str,
    input_col: str,
    routes: Routes,
    log_df: DataFrame,
    default: str | None = None,
) -> DataFrame:
    """Like ``classify_routes``, but reuse the reply from each ID's latest ``attempt`` in ``log_df``."""
    latest_df = first_per_key(log_df, [id_col], [F.desc("attempt")])
    replies_df = frame.join(
        latest_df.select(id_col, F.col("reply").alias("router_reply")), id_col, "left"
    )
    return parse_routes(replies_df, "router_reply", input_col, routes, default)


def dispatch_routes(
    decisions_df: DataFrame, routes: Routes, default: str = PASSTHROUGH_TEMPLATE
) -> DataFrame:
    """Add ``prompt`` by rendering the matched route's template, or else ``default``, with ``input_used``."""
    return _with_prompt(routes.join_onto(decisions_df, "route"), default).drop(
        "_route", "_pieces"
    )


def answer_routed_prompts(prompts_df: DataFrame, model: ChatModel) -> DataFrame:
    """Generate an ``answer`` for each routed ``prompt``, using a single model step for all routes."""
    return generate(
        prompts_df, "prompt", model, "answer", temperature=ROUTING_TEMPERATURE
    )


def route_and_answer(
    frame: DataFrame,
    input_col: str,
    routes: Routes,
    model: ChatModel,
    router: ChatModel | None = None,
    default: str = PASSTHROUGH_TEMPLATE,
) -> DataFrame:
    """Route and answer every input in one pass. ``model`` also routes unless a ``router`` is given."""
    if router is None or router == model:
        router = model = model.shared_by(2)
    return answer_routed_prompts(
        classify_routes(frame, input_col, routes, router, default), model
    )


def _with_prompt(joined_df: DataFrame, default: str) -> DataFrame:
    input_used = F.col("input_used")
    route_prompt = F.when(
        F.col("route_status") == "matched",
        fill_template_parts(F.col("_pieces"), input_used),
    )
    return joined_df.withColumn(
        "prompt",
        route_prompt.otherwise(
            build_prompt_column(joined_df, default, {"input": input_used})
        ),
    )
