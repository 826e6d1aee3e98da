"""Jobs that turn raw documents and embeddings into training data for language models."""
