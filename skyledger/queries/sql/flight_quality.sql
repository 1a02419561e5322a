SELECT * EXCLUDE (source_sha256) FROM build_flight_silver
