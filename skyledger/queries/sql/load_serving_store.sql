SELECT * EXCLUDE (keys) FROM served_documents
