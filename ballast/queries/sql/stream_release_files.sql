SELECT * FROM release_files_ingest
