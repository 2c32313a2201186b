"""Named jobs, each a function of (session, tables folder) returning a DataFrame."""

from __future__ import annotations

from framesift.plans import archive_jobs, detection_jobs, ingest_jobs, training_jobs
from framesift.plans.stride_comparison import compare_keyframe_strides

JOBS = {
    # Frame archive, verdict cache and plate-frame search.
    "plate_frames_cold": archive_jobs.plate_frames_cold,
    "plate_frames_warm": archive_jobs.plate_frames_warm,
    "live_plate_frames": archive_jobs.live_plate_frames,
    "resolve_frame_verdicts": archive_jobs.resolve_frame_verdicts,
    "plate_run_summary": archive_jobs.plate_run_summary,
    "archived_plate_frames_from_cache": archive_jobs.archived_plate_frames_from_cache,
    "assign_bags": archive_jobs.assign_bags,
    "mark_keyframes": archive_jobs.mark_keyframes,
    "fingerprint_frames": archive_jobs.fingerprint_frames,
    "frame_cache_lookup": archive_jobs.frame_cache_lookup,
    "pending_keyframes": archive_jobs.pending_keyframes,
    "run_detector_on_keyframes": archive_jobs.run_detector_on_keyframes,
    "upsert_verdict_cache": archive_jobs.upsert_verdict_cache,
    "import_cache_markers": archive_jobs.import_cache_markers,
    "plate_segments": archive_jobs.plate_segments,
    "detector_agreement": archive_jobs.detector_agreement,
    # Recorded detector output.
    "vehicle_detections": detection_jobs.vehicle_detections,
    "pixel_vehicle_boxes": detection_jobs.pixel_vehicle_boxes,
    "plate_search_regions": detection_jobs.plate_search_regions,
    "plate_input_sizes_wide": detection_jobs.plate_input_sizes_wide,
    "plate_quads": detection_jobs.plate_quads,
    "plate_quads_in_frame": detection_jobs.plate_quads_in_frame,
    "normalize_character_boxes": detection_jobs.normalize_character_boxes,
    "locate_plates": detection_jobs.locate_plates,
    "read_plate_numbers": detection_jobs.read_plate_numbers,
    "compare_keyframe_strides": compare_keyframe_strides,
    "evaluate_detections": detection_jobs.evaluate_detections,
    "track_vehicles": detection_jobs.track_vehicles,
    "region_plate_presence": detection_jobs.region_plate_presence,
    "two_stage_plate_verdicts": detection_jobs.two_stage_plate_verdicts,
    "ssd_plate_counts": detection_jobs.ssd_plate_counts,
    "detections_per_frame": detection_jobs.detections_per_frame,
    "top_k_detections": detection_jobs.top_k_detections,
    "suppress_overlapping_detections": detection_jobs.suppress_overlapping_detections,
    "overlapping_detection_pairs": detection_jobs.overlapping_detection_pairs,
    "nested_detections": detection_jobs.nested_detections,
    "postprocess_vehicle_candidates": detection_jobs.postprocess_vehicle_candidates,
    # Uploads, bag files, recorded captures, published lists and annotation files.
    "scan_landing_bags": ingest_jobs.scan_landing_bags,
    "unpack_landing_bags": ingest_jobs.unpack_landing_bags,
    "latest_uploads": ingest_jobs.latest_uploads,
    "audit_uploads": ingest_jobs.audit_uploads,
    "find_repeated_footage": ingest_jobs.find_repeated_footage,
    "ingest_landing_bags": ingest_jobs.ingest_landing_bags,
    "ingest_capture_files": ingest_jobs.ingest_capture_files,
    "repack_archived_bags": ingest_jobs.repack_archived_bags,
    "write_plate_frame_lists": ingest_jobs.write_plate_frame_lists,
    "plate_frames_from_uploads": ingest_jobs.plate_frames_from_uploads,
    "plate_frames_from_captures": ingest_jobs.plate_frames_from_captures,
    "read_box_label_files": ingest_jobs.read_box_label_files,
    "write_box_label_files": ingest_jobs.write_box_label_files,
    "read_shape_files": ingest_jobs.read_shape_files,
    "write_shape_files": ingest_jobs.write_shape_files,
    "box_label_geometry": ingest_jobs.box_label_geometry,
    "decode_yolo_rows": detection_jobs.decode_yolo_rows,
    "yolo_plate_counts": detection_jobs.yolo_plate_counts,
    "encode_plate_targets": training_jobs.encode_plate_targets,
    "plate_detection_loss": training_jobs.plate_detection_loss,
    "sample_training_batches": training_jobs.sample_training_batches,
    "warp_training_samples": training_jobs.warp_training_samples,
    "augment_training_samples": training_jobs.augment_training_samples,
    "train_plate_detector": training_jobs.train_plate_detector,
}
