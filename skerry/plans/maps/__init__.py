"""Two-dimensional image embeddings (maps), and models that project new images onto them."""
