"""Remove a site's pages from the page store and the text output, e.g. for a takedown request.

These are soft deletes: pagemill never physically deletes a caller's data. Replaced data is hidden from
all readers, and its path is returned so that its owner can purge it.
"""

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from pagemill import folders
from pagemill.functions import keys, text
from pagemill.operators.page_lines import split_lines
from pagemill.plans.page_store import read_store
from pagemill.sinks.files import Rows, run_per_partition
from pagemill.sinks.page_files import protect_leading_bom
from pagemill.sinks.tables import current_version, publish_version
from pagemill.sources.page_files import read_lines_with_paths
from pagemill.sources.storage import Storage, resolve_task_location
from pagemill.sources.tables import read_parquet

_FOLDER_COLUMNS = "folder string, name string"


def _matches_domain(address: Column, domain: str) -> Column:
    """Check whether an address's host is the domain or one of its subdomains, ignoring ASCII case."""
    folders.require_non_empty_paths(domain=domain)
    dotted_host = concat(lit("."), text.ascii_lower(keys.address_host(address)))
    return coalesce(
        dotted_host.endswith(text.ascii_lower(lit(f".{domain}"))), lit(False)
    )


def delete_site_from_store(
    spark: SparkSession, store_folder: str, domain: str
) -> str | None:
    """Publish the store without a site. Return the replaced version's path, or None if no pages matched."""
    store = read_store(spark, store_folder)
    is_site_page = _matches_domain(col("address"), domain)
    if store.where(is_site_page).isEmpty():
        return None
    previous_version = current_version(spark, store_folder)
    publish_version(spark, store_folder, store.where(~is_site_page).write.parquet)
    return previous_version


def _require_no_subfolders(storage: Storage, rows: Rows) -> None:
    for folder, _ in rows:
        file_system, path = storage.connect(folder.as_py())
        if not all(
            info.is_file for info in file_system.get_file_info(fs.FileSelector(path))
        ):
            raise ValueError(
                f"{folder} can't be exchanged: text must lie in subfolders that hold only files"
            )


def _stage_site_deletion(lines: DataFrame, domain: str, staging_path: str) -> None:
    """Stage the list of folders containing the site's pages, and the lines to retain from each."""
    is_site_page = _matches_domain(
        keys.key_address(col("page_key"), keys.key_stamp("page_key")), domain
    )
    lines.where(is_site_page).selectExpr(
        "folder", "md5(folder) AS name"
    ).distinct().write.parquet(f"{staging_path}/folders")
    affected = read_parquet(
        lines.sparkSession, f"{staging_path}/folders", _FOLDER_COLUMNS
    )
    if affected.isEmpty():
        raise folders.NothingToPublish
    run_per_partition(affected, _require_no_subfolders)
    remaining = (
        lines.where(~is_site_page)
        .join(affected, "folder")
        .select(protect_leading_bom("line_text"), "name")
    )
    remaining.write.partitionBy("name").text(
        f"{staging_path}/new", compression="gzip", lineSep="\n"
    )


def _exchange(spark: SparkSession, order: str) -> None:
    """Move each affected folder to `old` and swap in its replacement, if any. Retries skip completed steps."""

    def swap_folders(storage: Storage, rows: Rows) -> None:
        for folder, name in rows:
            file_system, live_path = storage.connect(folder.as_py())
            old_path, new_path = (
                storage.connect(f"{order}/{subfolder}/name={name}")[1]
                for subfolder in ("old", "new")
            )
            has_old, has_new = (
                info.type != fs.FileType.NotFound
                for info in file_system.get_file_info([old_path, new_path])
            )
            if not has_old:
                file_system.move(live_path, old_path)
            if has_new:
                file_system.move(new_path, live_path)

    if not folders.exists(spark, f"{order}/done"):
        folders.make_dirs(spark, f"{order}/old")
        run_per_partition(
            read_parquet(spark, f"{order}/folders", _FOLDER_COLUMNS), swap_folders
        )
        folders.make_dirs(spark, f"{order}/done")


def delete_site_from_lines(
    spark: SparkSession, output_folder: str, domain: str, separator: str | None = None
) -> str | None:
    """Remove a site's pages from text output, rewriting only the subfolders that contain them.

    All other lines are preserved, including malformed ones; a folder with no remaining lines is removed.
    Replacements are staged before any folder is moved, so an interrupted run loses no data and the next
    run completes it. Returns the path holding the replaced folders, or None if there were none.
    """
    root = resolve_task_location(spark, output_folder)
    runs_root = f"{root}/_withdrawals"
    last_run_no = folders.get_latest_folder_number(spark, runs_root, "run") or 0
    if last_run_no:
        _exchange(spark, folders.numbered_folder_path(runs_root, "run", last_run_no))
    lines = split_lines(read_lines_with_paths(spark, root), separator)
    run_path = folders.numbered_folder_path(runs_root, "run", last_run_no + 1)
    if not folders.publish_atomically(
        spark,
        run_path,
        lambda staging_path: _stage_site_deletion(lines, domain, staging_path),
    ):
        return None
    _exchange(spark, run_path)
    return f"{run_path}/old"
