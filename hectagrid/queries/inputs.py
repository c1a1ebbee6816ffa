"""Load, validate and profile the inputs of a study."""

from pyspark.sql import DataFrame, SparkSession

from hectagrid.functions.geometry import BOUNDS
from hectagrid.lattice import Lattice
from hectagrid.operators import catalog, layers, validity
from hectagrid.operators.grid import POSITION_COLUMNS
from hectagrid.operators.shapes import FEATURE_KEY
from hectagrid.operators.uploads import RECORD_KEY
from hectagrid.plans import bookkeeping, inputs
from hectagrid.sources.delimited import write_delimited
from hectagrid.sources.workspace import Workspace
from hectagrid.study import Study


def load_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every input grid row with its status, plus bounds and position for valid cells."""
    return inputs.load_grid(Study(spark, data_dir), Workspace(spark, output_dir))


def make_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lattice: Lattice = Lattice(),
) -> DataFrame:
    """Generate a gapless regular grid covering all input layers, for studies without a grid."""
    cells = inputs.make_grid(
        Study(spark, data_dir, lattice=lattice), Workspace(spark, output_dir)
    )
    return cells.selectExpr(
        "square_id", *POSITION_COLUMNS, *BOUNDS, f"{lattice.srid:d} AS srid"
    )


def ingest_layer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and ingest uploads as text files; return each record's status and geometry summary."""
    study = Study(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    files = write_delimited(study.table("layer_uploads"), workspace, "uploaded_files")
    records = layers.with_geometry_summary(
        inputs.ingest_files(workspace, files, study.lattice.srid)
    )
    return records.select(
        *RECORD_KEY, "status", "layer_name", "kind", "vertices", *BOUNDS, "score"
    )


def ensure_feature_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign deterministic feature IDs to uploaded records, starting at 1 within each layer."""
    uploads = Study(spark, data_dir).table("layer_uploads")
    records_with_ids = inputs.assign_record_ids(Workspace(spark, output_dir), uploads)
    return records_with_ids.select(*RECORD_KEY, *FEATURE_KEY)


def profile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each layer's size, missing geometries, SRIDs, geometry types and extent."""
    study = Study(spark, data_dir)
    return layers.profile_layers(study.features, study.lattice.srid)


def layer_total_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each layer's area after geometry repair and the denominator for its piece shares."""
    study = Study(spark, data_dir)
    return layers.compute_layer_totals(study.features, study.lattice.srid).select(
        "layer_name", "features", "usable_features", "total_area", "share_base"
    )


def audit_geometry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each usable feature for Simple Features validity and report any failure reason."""
    return inputs.audit_layers(Study(spark, data_dir), Workspace(spark, output_dir))


def repair_feature_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's area after geometry repair alongside the area of its original rings."""
    study = Study(spark, data_dir)
    areas = layers.compute_feature_areas(study.features, study.lattice.srid)
    return areas.select(*FEATURE_KEY, "area", "drawn_area")


def duplicate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features with duplicate geometries within a layer, which are double-counted in sums."""
    study = Study(spark, data_dir)
    return validity.find_duplicate_geometries(study.features, study.lattice.srid)


def validate_gridded_pieces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivered piece's status: valid, duplicate, unmatched, no area or oversized."""
    validated_pieces = inputs.validate_and_store_pieces(
        Study(spark, data_dir), Workspace(spark, output_dir)
    )
    return validated_pieces.select("id", "origin_layer", "status")


def validate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report model table rows that are duplicates, have dangling references or cannot be applied."""
    return bookkeeping.report_model_errors(
        Study(spark, data_dir), Workspace(spark, output_dir)
    )


def register_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register all inputs and outputs in the map client catalog; return it with CRS authorities."""
    study = Study(spark, data_dir)
    original_catalog = study.table(bookkeeping.CATALOG_TABLE)
    updated_catalog = bookkeeping.register_model(study, Workspace(spark, output_dir))
    flagged_catalog = catalog.with_is_new(
        updated_catalog, original_catalog, *catalog.CATALOG_KEY
    )
    enriched_catalog = catalog.with_authority(
        flagged_catalog, study.table("spatial_ref_sys")
    )
    return enriched_catalog.select(
        *original_catalog.columns, "is_new", "auth_name", "auth_srid"
    )


def assign_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently assign every delivered layer to 'helper' and return the updated definitions."""
    study = Study(spark, data_dir)
    delivered_layers = study.pieces.selectExpr("origin_layer AS layer_name").distinct()
    updated_definitions = bookkeeping.assign_layers(
        study, Workspace(spark, output_dir), "helper", delivered_layers
    )
    return catalog.with_is_new(updated_definitions, study.model.definitions, "id")
