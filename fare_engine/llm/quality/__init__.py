"""A quality classifier trained by positive-unlabelled (PU) learning on trusted documents and web text."""
