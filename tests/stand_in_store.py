"""A fake object store that exposes a local directory through PyArrow's file system interface."""

import io

import pyarrow as pa
import pyarrow.fs as pafs


def connect(bucket, settings):
    """Check the bucket's access key and connect. With ``faulty``, writes fail after two bytes."""
    if settings.get(f"fs.fake.{bucket}.key") != f"made-up key of {bucket}":
        raise PermissionError(f"no access to {bucket}")
    is_faulty = f"fs.fake.{bucket}.faulty" in settings
    return (
        pafs.PyFileSystem(FakeStoreHandler(settings["fs.fake.root"], is_faulty)),
        bucket,
    )


class FailingFile(io.FileIO):
    def write(self, content):
        super().write(bytes(content)[:2])
        raise ConnectionResetError("the transfer broke off")


class FakeStoreHandler(pafs.FSSpecHandler):
    def __init__(self, root, is_faulty):
        super().__init__(pafs.SubTreeFileSystem(root, pafs.LocalFileSystem()))
        self.root, self.is_faulty = root, is_faulty
        self.get_file_info = self.get_file_info_selector = self.fs.get_file_info
        for name in ("open_input_file", "move", "delete_file"):
            setattr(self, name, getattr(self.fs, name))

    def get_type_name(self):
        return "fake"

    def create_dir(self, path, recursive):
        self.fs.create_dir(path)

    def open_output_stream(self, path, metadata):
        opener = FailingFile if self.is_faulty else io.FileIO
        return pa.PythonFile(opener(f"{self.root}/{path}", "w"), "w")
