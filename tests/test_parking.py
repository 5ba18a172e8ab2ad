"""Tests for dead-lettering and replaying files with no decoder. WebP/AVIF inputs are synthetic."""

from collections import Counter

import pytest
from pyspark import TaskContext

from boxwright import folders
from boxwright.imaging.codec import decode
from boxwright.imaging.native import NativeCodecs
from boxwright.plans.crawl import CrawlStore, replay_dead_letter_media
from boxwright.plans.loading import DatasetStore, load_images, replay_dead_letters
from boxwright.queries import crawl, pictures, stores, streams
from boxwright.sources.files import scan_downloaded_images
from tests.support import made_up, png
from tests.support.brute_force import md5
from tests.support.compare import read_table_rows
from tests.support.failures import Stop, delete_last_commit, stop
from tests.support.made_up import (
    CAR,
    TRUNCATED_PNG,
    GREY_PNG,
    TRUCK_AND_BUS,
    day,
    frame,
)

pytestmark = pytest.mark.skipif(
    NativeCodecs().has_pillow, reason="Pillow decodes these formats"
)

WEBP = b"RIFF\0\0\0\0WEBP"
AVIF = b"\0\0\0\0ftypavif"
DECODERS = {"webp": lambda data: decode(data[12:])}
FILES = {
    "plain.jpg": CAR,
    "cut.jpg": TRUNCATED_PNG,
    "foreign.jpg": WEBP + GREY_PNG,
    "header.jpg": WEBP,
    "other.jpg": AVIF + CAR,
    "wins.JPG": CAR,
    "wins.jpg": WEBP + TRUCK_AND_BUS,
    "loses.JPG": WEBP + GREY_PNG,
    "loses.jpg": CAR,
}


def load(store, files):
    rows = [(f"data/{name}", data, day(0)) for name, data in files.items()]
    return load_images(
        scan_downloaded_images(frame(rows, "image_files")), store, (4, 4)
    )


def collect_outcomes(files_df):
    return {
        row.file_path.removeprefix("data/"): row.outcome for row in files_df.collect()
    }


def stored(store):
    return dict(store.images.read().select("image_id", "pixel_md5").collect())


def digests(**files):
    return {image_id: md5(png.read(data).tobytes()) for image_id, data in files.items()}


def test_dead_letters_from_one_task_are_replayed_in_parallel(spark, tmp_path):
    def decode_and_log_partition(data):
        with open(tmp_path / "tasks", "a") as log:
            log.write(f"{TaskContext.get().partitionId()}\n")
        return decode(data[12:])

    store = DatasetStore(spark, f"{tmp_path}/store")
    files_df = frame(
        [(f"data/{n}.jpg", WEBP + CAR, day(0)) for n in range(90)], "image_files"
    )
    load_images(scan_downloaded_images(files_df).coalesce(1), store, (4, 4))
    replayed_df = replay_dead_letters(
        store, {"webp": decode_and_log_partition}, size=(4, 4)
    )
    assert collect_outcomes(replayed_df) == {f"{n}.jpg": "recovered" for n in range(90)}
    files_per_partition = Counter((tmp_path / "tasks").read_text().split())
    assert files_per_partition.total() == 90 and max(files_per_partition.values()) <= 30


def test_replay_produces_same_store_as_load_with_decoder(spark, tmp_path):
    store = DatasetStore(
        spark, str(tmp_path), frame([("old", GREY_PNG)], "stored_images")
    )
    unsupported_files = {
        name: data for name, data in FILES.items() if data[:12] in (WEBP, AVIF)
    }
    expected = dict.fromkeys(FILES, "loaded") | dict.fromkeys(
        unsupported_files, "parked"
    )
    assert collect_outcomes(load(store, FILES)) == expected | {"cut.jpg": "rejected"}
    assert stored(store) == {"old": None} | digests(plain=CAR, wins=CAR, loses=CAR)

    failing_store = DatasetStore(spark, str(tmp_path))
    failing_store.letters.replayed.append = stop
    labels_df = frame(
        [(name, 0, 1, 0, 1, "Car") for name in ("foreign", "header")], "vehicle_labels"
    )
    with pytest.raises(Stop):
        replay_dead_letters(failing_store, DECODERS, labels_df, (4, 4))
    assert collect_outcomes(
        replay_dead_letters(store, DECODERS, labels_df, (4, 4))
    ) == {
        **dict.fromkeys(["foreign.jpg", "wins.jpg", "loses.JPG"], "recovered"),
        "header.jpg": "rejected_on_replay",
        "other.jpg": "parked",
    }
    assert read_table_rows(tmp_path / "labels", "image_id") == [("foreign",)]
    rejected = read_table_rows(tmp_path / "reports/rejected_on_replay", "file_path")
    assert rejected == [("data/header.jpg",)]

    load(store, FILES)
    folders.replay_parked_pictures(spark, str(tmp_path), decoders=DECODERS, size=(4, 4))
    expected_digests = digests(
        plain=CAR, foreign=GREY_PNG, wins=TRUCK_AND_BUS, loses=CAR
    )
    assert stored(store) == {"old": None} | expected_digests
    assert len(read_table_rows(tmp_path / "images", "image_id")) == 4 + 2
    dead_letters = read_table_rows(
        tmp_path / "parked", "file_path", "image_data", "reason"
    )
    assert sorted(dead_letters) == sorted(
        (f"data/{name}", data, f"no decoder: {'webp' if WEBP in data else 'avif'}")
        for name, data in unsupported_files.items()
    )


def test_replay_preserves_load_order(spark, tmp_path):
    store = DatasetStore(spark, str(tmp_path))
    load(store, {"stale.jpg": WEBP + CAR, "fresh.jpg": CAR})
    load(store, {"stale.JPG": GREY_PNG, "fresh.JPG": WEBP + GREY_PNG})
    replay_dead_letters(store, DECODERS, size=(4, 4))
    assert stored(store) == digests(stale=GREY_PNG, fresh=GREY_PNG)


def test_compaction_preserves_pending_dead_letters_and_load_order(spark, tmp_path):
    old_store, new_store = (
        DatasetStore(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    load(old_store, {"stale.jpg": WEBP + CAR, "waits.jpg": WEBP + CAR})
    old_store.compact(new_store.folder)
    load(new_store, {"stale.JPG": GREY_PNG})
    replay_dead_letters(new_store, DECODERS, size=(4, 4))
    assert stored(new_store) == digests(stale=GREY_PNG, waits=CAR)


def test_header_only_webp_fails_only_its_own_row_in_batch_and_streaming(
    spark, tmp_path
):
    data_dir = made_up.write_data_dir(
        tmp_path,
        image_files=[("a.jpg", WEBP, day(0)), ("b.jpg", CAR, day(0))],
        uploads=[(1, day(0), "a.jpg", WEBP), (2, day(0), "b.jpg", CAR)],
        text_files=[("weights/default.pt", made_up.weights(), day(0))],
        vehicle_labels=[],
    )
    decoded_df = pictures.decode_images(spark, data_dir).select(
        "file_path", "is_readable"
    )
    assert dict(decoded_df.collect()) == {"a.jpg": False, "b.jpg": True}
    feedback_df = streams.stream_upload_feedback(spark, data_dir, f"{tmp_path}/out")
    assert [row.upload_id for row in feedback_df.collect()] == [2]
    rejected = read_table_rows(
        tmp_path / "out/reports/refused_uploads", "upload_id", "error"
    )
    assert rejected == [(1, "no decoder: webp")]


PAYLOADS = {
    "car": CAR,
    "grey": WEBP + GREY_PNG,
    "bus": WEBP + TRUCK_AND_BUS,
    "cut": WEBP,
    "new": AVIF,
}


def write_crawl_tables(data_dir):
    searches = [
        (
            1,
            "cars",
            "images",
            day(1),
            made_up.make_image_search_response("grey", "cut", "new", "bus"),
        ),
        (
            2,
            "cars",
            "images",
            day(2),
            made_up.make_image_search_response("car", "grey", "cut", "grey"),
        ),
        (3, "vans", "images", day(3), made_up.make_image_search_response("grey")),
    ]
    responses = [(url, 200, 1, payload) for url, payload in PAYLOADS.items()]
    tables = {"search_responses": searches, "web_responses": responses, "videos": []}
    return made_up.write_data_dir(data_dir, **tables)


def test_replayed_downloads_backfill_crawl_exactly_once(spark, tmp_path):
    data_dir = write_crawl_tables(tmp_path)
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        assert (
            crawl.crawl_and_store_media(
                spark, data_dir, output_dir, size=(4, 4)
            ).count()
            == 1
        )
    dead_letters = read_table_rows(f"{output_dir}/parked", "origin", "image_data")
    assert sorted(dead_letters) == sorted(
        item for item in PAYLOADS.items() if item[0] != "car"
    )

    failing_store = CrawlStore(spark, output_dir)
    failing_store.letters.replayed.append = stop
    with pytest.raises(Stop):
        replay_dead_letter_media(failing_store, DECODERS, (4, 4))
    replayed_df = folders.replay_parked_downloads(
        spark, output_dir, decoders=DECODERS, size=(4, 4)
    )
    assert dict(replayed_df.select("origin", "outcome").collect()) == {
        **dict.fromkeys(["grey", "bus"], "recovered"),
        "cut": "rejected_on_replay",
        "new": "parked",
    }
    columns = "query_text", "image_id", "search_id", "origin", "image_data"
    rows = sorted(read_table_rows(f"{output_dir}/images", *columns))
    assert {png.read(row[-1]).shape for row in rows} == {(4, 4, 3)}
    assert [row[:-1] for row in rows] == [
        ("cars", "image_1.png", 2, "car"),
        ("cars", "image_2.png", 2, "grey"),
        ("cars", "image_4.png", 1, "bus"),
        ("vans", "image_1.png", 3, "grey"),
    ]


def test_download_stream_replays_dead_letters_without_refetching(spark, tmp_path):
    data_dir = write_crawl_tables(tmp_path)
    output_dir = f"{tmp_path}/out"
    assert streams.stream_search_downloads(spark, data_dir, output_dir).count() == 1
    for _ in range(2):
        result_df = streams.stream_search_downloads(
            spark, data_dir, output_dir, stop, decoders=DECODERS
        )
    expected = [(url, md5(PAYLOADS[url])) for url in ("bus", "car", "grey")]
    assert sorted(result_df.select("url", "data_md5").collect()) == expected


def test_file_stream_restarted_with_decoder_keeps_latest_file(spark, tmp_path):
    files = [
        ("data/newer.JPG", CAR, day(1)),
        *[("data/newer.jpg", WEBP + GREY_PNG, day(2))] * 2,
        ("data/older.JPG", CAR, day(2)),
        ("data/older.jpg", WEBP + GREY_PNG, day(1)),
        ("data/cut.jpg", WEBP, day(1)),
    ]
    data_dir = made_up.write_data_dir(tmp_path, image_files=files)
    output_dir = tmp_path / "out"

    def run_stream(**options):
        result_df = streams.stream_image_store(
            spark, data_dir, str(output_dir), **options
        )
        return sorted(result_df.select("file_path", "data_md5").collect())

    assert run_stream() == [("data/newer.JPG", md5(CAR)), ("data/older.JPG", md5(CAR))]
    delete_last_commit(output_dir)
    run_stream()
    assert len(read_table_rows(output_dir / "parked", "ticket")) == 3
    expected = [("data/newer.jpg", md5(WEBP + GREY_PNG)), ("data/older.JPG", md5(CAR))]
    assert run_stream(decoders=DECODERS) == expected


def test_insert_new_images_uses_custom_decoders(spark, tmp_path):
    data_dir = made_up.write_data_dir(
        tmp_path, image_files=[("crawl/a.png", WEBP + CAR, day(0))]
    )
    result_df = stores.insert_new_images(
        spark, data_dir, decoders=DECODERS, size=(4, 4)
    )
    assert result_df.select("image_id", "width").collect() == [("a.png", 4)]
