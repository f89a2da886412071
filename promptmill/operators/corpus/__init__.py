"""Document loading, chunking, token counting and sampling."""
