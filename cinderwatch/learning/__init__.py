"""Models trained on stored readings. All scoring uses column expressions."""
