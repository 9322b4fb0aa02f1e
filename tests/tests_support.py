import os


def data_dir_of(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
