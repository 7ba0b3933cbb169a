"""Small utility jobs, each built on one operator. They also serve as usage examples."""
